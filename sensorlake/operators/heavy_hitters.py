"""Heavy hitters in one bounded-memory pass (mergeable Misra-Gries summaries).

Each task keeps at most `k` counters.  Arrow batches are counted exactly with
pandas and merged into the task's summary by the Misra-Gries merge rule: add
counters, subtract the (k+1)-th largest, drop the non-positive ones.  Every
estimate is a lower bound and undercounts by at most n_task/(k+1).  The
per-task summaries (k rows per task) are then summed by key in Spark; the sum
undercounts by at most N/(k+1) overall.  So with k = 2000 every key holding
1% of rows is found and each estimate is within 0.05% of all rows.  The
data itself is read in a single pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.runtime import ensure_checkpoint_dir

# Ship this module's task code by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    pruned = counts - cut
    return pruned[pruned > 0]


def _summaries(k: int, key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch[key].dropna().value_counts()
            summary = _prune(summary.add(counts, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({key: summary.index.astype(object), "_est": summary.values.astype("int64")})
        out["_is_total"] = False
        total = pd.DataFrame({key: [None], "_est": [rows], "_is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def misra_gries(df: DataFrame, key: str, k: int = 2000) -> DataFrame:
    """(key, _est, _bound, _total) per candidate key: `_est` undercounts the
    key's rows by at most `_bound` = N/(k+1), N being `_total`.

    The data is read once: each task emits its summary and its row count,
    and that small result (at most k+1 rows per task) is checkpointed so the
    merge and the total both read it rather than the data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()
    per_task = (
        df.select(key)
        .mapInPandas(_summaries(k, key), f"`{key}` {key_type}, _est bigint, _is_total boolean")
        .checkpoint()
    )
    total = per_task.where(F.col("_is_total")).agg(F.sum("_est")).scalar()
    merged = per_task.where(~F.col("_is_total")).groupBy(key).agg(F.sum("_est").alias("_est"))
    return merged.withColumn("_bound", total / F.lit(k + 1)).withColumn("_total", total)


def heavy_hitters(df: DataFrame, key: str, share: float, k: int = 2000) -> DataFrame:
    """Keys holding at least `share` of all rows, with estimated counts.

    Reports every key at or above the share; a reported key holds at least
    share - 1/(k+1) of all rows.
    """
    mg = misra_gries(df, key, k)
    threshold = F.col("_total") * F.lit(share) - F.col("_bound")
    return mg.where((F.col("_est") >= threshold) & (F.col("_est") > 0)).select(
        key, F.col("_est").cast("bigint").alias("readings_est")
    )
