"""The training table as a join of two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import zones
from sensorlake.plans.pipeline import ZoneStore
from sensorlake.sources.catalog import qualified
from sensorlake.sources.lines import parsed_feed
from sensorlake.streaming.parts import BATCH, create_parts, run_batches, write_part


def _around(rows: DataFrame, instant: str, others: DataFrame, other_instant: str) -> DataFrame:
    """`rows` between the first and last instant of `others`, which lets the scan skip the rest."""
    first, last = others.agg(F.min(other_instant), F.max(other_instant)).first()
    return rows.where(F.col(instant).between(F.lit(first).cast("bigint"), F.lit(last).cast("bigint")))


def join_training_pairs(spark: SparkSession, lines: DataFrame, customers: DataFrame, readings: DataFrame, store: ZoneStore) -> DataFrame:
    """Pair delivered step and phone readings at equal instants.

    Phone readings are kept once per trusted customer record of their user, and
    step readings once per curated record of their device, as in the batch
    training table.  Each batch stores what it keeps, then joins its new steps with
    all stored readings and its new readings with the steps before them.  So
    readings meet however far apart they arrive.  Returns the training table.
    """
    trusted = zones.customer_trusted(customers)
    curated = zones.customer_curated(trusted, readings)
    names = ("delivered_steps", "delivered_readings", "machine_learning_curated")
    step_table, reading_table, pair_table = ((store.database, name) for name in names)

    def kept(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        steps = parsed_feed(batch, "step_trainer").select(*schemas.STEP_TRAINER_FIELDS)
        phone = parsed_feed(batch, "accelerometer").select(*schemas.ACCELEROMETER_FIELDS)
        return zones.step_trainer_trusted(steps, curated), zones.accelerometer_trusted(phone, trusted)

    steps, phone = kept(spark.createDataFrame([], lines.schema))
    frames = (steps, phone, zones.machine_learning_curated(steps, phone))
    for table, frame in zip((step_table, reading_table, pair_table), frames):
        create_parts(spark, table, frame.schema, store.path(table[1]))

    def pair(batch: DataFrame, batch_id: int) -> None:
        for table, rows in zip((step_table, reading_table), kept(batch)):
            write_part(rows, table, batch_id)
        all_steps, all_readings = (spark.table(qualified(*t)) for t in (step_table, reading_table))
        new_steps, new_readings = (t.where(F.col(BATCH) == batch_id) for t in (all_steps, all_readings))
        before = _around(all_steps.where(F.col(BATCH) < batch_id), "sensorreadingtime", new_readings, "timestamp")
        until_now = _around(all_readings.where(F.col(BATCH) <= batch_id), "timestamp", new_steps, "sensorreadingtime")
        pairs = zones.machine_learning_curated(new_steps.drop(BATCH), until_now.drop(BATCH)).union(
            zones.machine_learning_curated(before.drop(BATCH), new_readings.drop(BATCH))
        )
        write_part(pairs, pair_table, batch_id)

    run_batches(lines, f"{store.root}/_checkpoints/training_join", pair)
    return spark.table(qualified(*pair_table)).drop(BATCH)
