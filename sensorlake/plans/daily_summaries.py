"""Profiles of the sensor feeds from stored summaries of single days.

A day's summary of a column has its counts and two sketches: one of its distinct
values, one of their order.  Sketches of several days merge into that of the whole
period, so any report over weeks or months reads a few kilobytes a day and never
the feeds.  Late readings are merged into the summary of their own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import utc_day
from sensorlake.plans import pipeline
from sensorlake.runtime import written
from sensorlake.sinks.files import replace_partitions, write_dataset

TABLE = "feed_summaries"
#: Distinct counts are off by about 0.8 %, and medians by about 0.3 % of the ranks.
DISTINCT_BITS, QUANTILE_SIZE = 14, 1024


def summarise_days(rows: DataFrame, table: str, instant: str) -> DataFrame:
    """One row per UTC day and column of `rows`.  Rows without instant are left out."""
    found = []
    for field in rows.schema.fields:
        value = F.col(field.name)
        order = F.lit(None).cast("binary") if isinstance(field.dataType, T.StringType) else F.kll_sketch_agg_double(value.cast("double"), QUANTILE_SIZE)
        distinct = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_BITS)
        found.append(F.struct(F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"), F.count_if(value.isNull()).alias("null_count"), distinct.alias("distinct"), order.alias("order")))
    daily = rows.groupBy(utc_day(F.col(instant)).alias("day")).agg(F.array(*found).alias("columns")).where("day IS NOT NULL")
    return daily.select(F.lit(table).alias("table_name"), "day", F.inline("columns"))


def _merged(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """Summaries with equal keys as one."""
    return summaries.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct").alias("distinct"), F.kll_merge_agg_double("order", QUANTILE_SIZE).alias("order"),
    )


def add_readings(store: pipeline.ZoneStore, readings: DataFrame, steps: DataFrame) -> None:
    """Bring new readings into the stored summaries; only those of their days are written anew.

    Each reading must be added once, since a sketch can't tell it from a repeated one.
    """
    new = summarise_days(readings, "accelerometer_landing", "timestamp").union(summarise_days(steps, "step_trainer_landing", "sensorreadingtime"))
    name = (store.database, TABLE)
    if not store.spark.catalog.tableExists(".".join(name)):
        write_dataset(new, store.path(TABLE), table=name, fmt="parquet", partition_by=["day"])
        return
    new = written(new, "new-summaries")
    stored = store.table(TABLE).join(new.select("day").distinct(), "day", "left_semi").select(*new.columns)
    days = written(_merged(stored.union(new), "table_name", "day", "column_name"), "merged-summaries")
    replace_partitions(days.select(store.table(TABLE).columns), name, ["day"])


def weekly_profile(store: pipeline.ZoneStore) -> DataFrame:
    """Rows, nulls, distinct values and median of every feed column by week, from the summaries."""
    week = F.date_trunc("week", "day").cast("date").alias("week_start")
    weeks = _merged(store.table(TABLE), week, "table_name", "column_name")
    median = F.when(F.kll_sketch_get_n_double("order") > 0, F.kll_sketch_get_quantile_double("order", F.lit(0.5)))
    return weeks.select("week_start", "table_name", "column_name", "row_count", "null_count", F.hll_sketch_estimate("distinct").alias("distinct_est"), median.alias("median_est"))
