"""Reports over the phone accelerometer feed.

Every report groups with partial (map-side) aggregation, so the bench-rig
account that sends a large share of all readings is pre-counted inside each
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import floor_to, magnitude, utc_day
from sensorlake.operators.heavy_hitters import heavy_hitters
from sensorlake.operators.sessions import gap_sessions

AXES = ["x", "y", "z"]


def _timed(readings: DataFrame) -> DataFrame:
    return readings.where(readings["user"].isNotNull() & readings["timestamp"].isNotNull())


def daily_by_user(readings: DataFrame) -> DataFrame:
    """Per user and UTC day: readings, mean of each axis, mean magnitude."""
    r = _timed(readings)
    return r.groupBy(r["user"], utc_day(r["timestamp"]).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(F.col(a).cast("double")).alias(f"mean_{a}") for a in AXES],
        F.avg(magnitude(F.col("x"), F.col("y"), F.col("z"))).alias("mean_magnitude"),
    )


def deduplicated(readings: DataFrame) -> DataFrame:
    """One row per distinct reading with the number of copies received."""
    return readings.groupBy("user", "timestamp", "x", "y", "z").agg(F.count(F.lit(1)).alias("copies"))


def resample_1s(readings: DataFrame) -> DataFrame:
    """Per user and second: readings and mean axes."""
    r = _timed(readings)
    return r.groupBy(r["user"], floor_to(r["timestamp"], 1000).alias("second_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(F.col(a).cast("double")).alias(f"mean_{a}") for a in AXES],
    )


def phone_sessions(readings: DataFrame, gap: int = 30_000) -> DataFrame:
    """Sessions of each user separated by more than `gap` ms without readings."""
    s = gap_sessions(readings.select("user", "timestamp"), "user", "timestamp", gap)
    return s.select(
        "user", "session_start", "session_end", "readings",
        (F.col("session_end") - F.col("session_start")).alias("duration_ms"),
    )


def reading_conflicts(readings: DataFrame) -> DataFrame:
    """(user, instant) pairs with several different readings."""
    r = _timed(readings)
    return (
        r.groupBy(r["user"], r["timestamp"])
        .agg(
            F.count_distinct(F.struct("x", "y", "z")).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("variants") >= 2)
    )


def top_users(readings: DataFrame, n: int = 10) -> DataFrame:
    """The `n` users with most readings and their share of all readings
    (rows with a null user count in the total only)."""
    total = readings.agg(F.count(F.lit(1))).scalar()
    per_user = (
        readings.where(readings["user"].isNotNull())
        .groupBy(readings["user"])
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    top = per_user.orderBy(F.col("readings").desc(), F.col("user").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("user").asc()))
    return top.select(
        rank.alias("rank"),
        "user",
        "readings",
        (F.col("readings") / total).cast("double").alias("share"),
    )


def heavy_users(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Users sending at least `share` of all readings, from a bounded-memory
    summary (see operators.heavy_hitters)."""
    return heavy_hitters(readings.select(readings["user"]), "user", share)


def timestamp_anomalies(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Readings per feed by class of instant: null, non_positive,
    seconds_scale (below 1e11, too small for epoch ms) or ok."""
    instants = readings.select(F.lit("accelerometer").alias("feed"), readings["timestamp"].alias("t")).unionByName(
        steps.select(F.lit("step_trainer").alias("feed"), steps["sensorreadingtime"].alias("t"))
    )
    t = F.col("t")
    anomaly = (
        F.when(t.isNull(), "null")
        .when(t <= 0, "non_positive")
        .when(t < F.lit(100_000_000_000), "seconds_scale")
        .otherwise("ok")
    )
    return instants.groupBy("feed", anomaly.alias("anomaly")).agg(F.count(F.lit(1)).alias("rows"))
