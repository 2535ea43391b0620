"""Aggregates of delivered readings, in two steps.

The first function of each pair summarises one micro-batch, the second puts the
summaries of all batches together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import epoch_ms, floor_to, magnitude

MINUTE = 60_000


def minute_users(readings: DataFrame) -> DataFrame:
    """Readings per minute of reading time and user."""
    r = readings.where(F.col("timestamp").isNotNull())
    return r.groupBy(floor_to(F.col("timestamp"), MINUTE).alias("window_start"), "user").agg(F.count("*").alias("readings"))


def minute_counts(parts: DataFrame) -> DataFrame:
    """Per minute: readings and distinct users."""
    return parts.groupBy("window_start").agg(
        F.sum("readings").alias("readings"), F.count_distinct("user").alias("users")
    ).select("window_start", (F.col("window_start") + MINUTE).alias("window_end"), "readings", "users")


def punctual_readings(records: DataFrame, lateness_ms: int) -> DataFrame:
    """Per feed and minute of `instant`: readings that arrived within `lateness_ms`
    of their instant (on_time), later ones (dropped), and the last arrival."""
    late = epoch_ms(F.col("received_at")) - F.col("instant") > lateness_ms
    return records.where(F.col("instant").isNotNull()).groupBy("feed", floor_to(F.col("instant"), MINUTE).alias("window_start")).agg(
        F.count_if(~late).alias("on_time"), F.count_if(late).alias("dropped"), F.max(epoch_ms(F.col("received_at"))).alias("last_arrival"),
    )


def punctual_counts(parts: DataFrame) -> DataFrame:
    """On-time and dropped readings of every window with an on-time one."""
    sums = parts.groupBy("feed", "window_start").agg(F.sum("on_time").alias("on_time"), F.sum("dropped").alias("dropped"))
    return sums.where("on_time > 0")


def minute_motion(readings: DataFrame) -> DataFrame:
    """Count, sum and maximum of acceleration magnitude per user and minute."""
    r = readings.dropna(subset=["user", "timestamp", "x", "y", "z"])
    m = magnitude(F.col("x"), F.col("y"), F.col("z"))
    return r.groupBy("user", floor_to(F.col("timestamp"), MINUTE).alias("minute")).agg(
        F.count("*").alias("readings"), F.sum(m).alias("total"), F.max(m).alias("max_magnitude")
    )


def sliding_motion(parts: DataFrame, minutes: int = 5) -> DataFrame:
    """Per user and window of `minutes`, one starting every minute: readings, mean
    and greatest acceleration magnitude."""
    starts = F.sequence(F.col("minute") - (minutes - 1) * MINUTE, F.col("minute"), F.lit(MINUTE).cast("bigint"))
    summed = parts.groupBy("user", "minute").agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"), F.max("max_magnitude").alias("greatest")
    )
    return summed.withColumn("window_start", F.explode(starts)).groupBy("user", "window_start").agg(
        F.sum("readings").alias("readings"),
        (F.sum("total") / F.sum("readings")).alias("mean_magnitude"),
        F.max("greatest").alias("max_magnitude"),
    )


def first_deliveries(readings: DataFrame) -> DataFrame:
    """The first delivery of each (user, instant): least arrival, then path, then line
    number.  Summaries of batches are put together by the same rule."""
    r = readings.dropna(subset=["user", "timestamp"])
    first = r.groupBy("user", "timestamp").agg(F.min(F.struct("received_at", "path", "line_no", "x", "y", "z")).alias("f"))
    return first.select("user", "timestamp", "f.*")
