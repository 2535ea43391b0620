"""Gap-based sessions over a time series, split so one hot key cannot stall a task.

A session of a key is a maximal run of its rows, in time order, where no gap
between consecutive rows exceeds `gap` milliseconds.

A plain window partitioned by the key would put all rows of a key in one
task; one bench-rig account can hold a tenth of all readings.  Instead the
rows are read once and windowed by (key, time chunk): inside a chunk they
are cut into session pieces, which are aggregated on the spot.  Pieces of
one chunk are more than `gap` apart by construction, so only pieces on
either side of a chunk boundary can belong together; a second, much smaller
window over the pieces of each key stitches them into sessions.  The
session aggregates are sums of the piece aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(
    df: DataFrame,
    key: str,
    time: str,
    gap: int,
    sums: dict[str, Column] | None = None,
    chunk: int = 600_000,
) -> DataFrame:
    """One row per session: key, session_start, session_end, readings and,
    for each entry of `sums`, the sum of that expression over the session.

    Rows with a null key or time are left out.  Rows sharing an instant are
    in the same session.  `chunk` (ms) bounds the rows one window task sees
    for a single key.
    """
    sums = sums or {}
    t = F.col(time)
    rows = df.where(F.col(key).isNotNull() & t.isNotNull()).withColumn(
        "_chunk", F.floor(t / F.lit(chunk))
    )
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(time)
    prev = F.lag(t).over(in_chunk)
    rows = rows.withColumn("_new", prev.isNull() | ((t - prev) > F.lit(gap)))
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_piece", F.max(F.when(F.col("_new"), t)).over(upto))
    pieces = rows.groupBy(key, "_piece").agg(
        F.max(time).alias("_end"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(expr).alias(f"_s_{name}") for name, expr in sums.items()],
    )
    by_key = Window.partitionBy(key).orderBy("_piece")
    prev_end = F.lag("_end").over(by_key)
    pieces = pieces.withColumn("_joins", prev_end.isNotNull() & ((F.col("_piece") - prev_end) <= F.lit(gap)))
    pieces = pieces.withColumn(
        "session_start",
        F.max(F.when(~F.col("_joins"), F.col("_piece"))).over(
            by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return pieces.groupBy(key, "session_start").agg(
        F.max("_end").alias("session_end"),
        F.sum("_rows").alias("readings"),
        *[F.sum(f"_s_{name}").alias(name) for name in sums],
    )
