"""How fast phone users move to and fro."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import floor_to
from sensorlake.operators.relational import dealt, rows_with_match
from sensorlake.plans import zones

WINDOW = 10_000
LEAST_READINGS = 25
#: Cycles per second that are tried: 0.20 to 2.50 in steps of 0.05.
FREQUENCIES = np.arange(20, 251, 5) / 100


def strongest_frequency(times: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The frequency with the greatest power in each window, and its share of all motion.

    `times` are seconds, `values` has a column per axis, and windows begin at `starts`.
    The share is nan where no axis varies.
    """
    sizes = np.diff(np.append(starts, len(times)))
    moves = np.maximum.reduceat(values, starts) > np.minimum.reduceat(values, starts)
    means = np.add.reduceat(values, starts) / sizes[:, None]
    offsets = (values - np.repeat(means, sizes, axis=0)) * np.repeat(moves, sizes, axis=0)
    power = np.empty((len(FREQUENCIES), len(starts)))
    for i, frequency in enumerate(FREQUENCIES):
        angles = 2 * np.pi * frequency * times[:, None]
        power[i] = (np.add.reduceat(offsets * np.cos(angles), starts) ** 2 + np.add.reduceat(offsets * np.sin(angles), starts) ** 2).sum(axis=1)
    # Of frequencies that differ by rounding only, the lowest counts.
    best = np.argmax(power >= power.max(axis=0) * (1 - 1e-9), axis=0)
    motion = np.where(moves.any(axis=1), np.add.reduceat(offsets**2, starts).sum(axis=1), np.nan)
    return FREQUENCIES[best], power[best, np.arange(len(starts))] / (sizes * motion)


def movement_cadence(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Per consenting user and ten seconds: readings, the strongest frequency and how much of the motion it explains.

    Windows with fewer than 25 different readings are left out.  Frequency and strength are
    null where nothing moves.
    """
    kept = rows_with_match(readings.dropna(subset=["timestamp", "x", "y", "z"]), zones.customer_trusted(customers), "user", "email")
    kept = dealt(kept.withColumn("window_start", floor_to(F.col("timestamp"), WINDOW)), "user", "window_start").distinct()
    reading = F.struct(((F.col("timestamp") - F.col("window_start")) / 1000).alias("t"), *(F.col(axis).cast("double").alias(axis) for axis in "xyz"))
    windows = kept.groupBy("user", "window_start").agg(F.collect_list(reading).alias("own")).where(F.size("own") >= LEAST_READINGS)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch["own"]
                t, *axes = (column.to_numpy() for column in own.flatten().flatten())
                offsets = own.offsets.to_numpy() - own.offsets[0].as_py()
                frequency, strength = strongest_frequency(t, np.stack(axes, axis=1), offsets[:-1])
                still = np.isnan(strength)
                yield pa.RecordBatch.from_arrays(
                    [batch["user"], batch["window_start"], pa.array(np.diff(offsets).astype(np.int64)), pa.array(frequency, mask=still), pa.array(strength, mask=still)],
                    ["user", "window_start", "readings", "cadence_hz", "strength"],
                )

    return windows.mapInArrow(measured, "user string, window_start long, readings long, cadence_hz double, strength double")
