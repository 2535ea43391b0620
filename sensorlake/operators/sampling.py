"""Uniform samples of members that exist only as counts.

Rows stand for several members each.  In a fixed order of the rows, every member
has a place; a sample is a draw of places, and `members_at` finds the rows they
belong to.  Nothing is expanded to single members.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group's rows are dealt into, so that a large group is counted by many tasks.
CHUNKS = 4096


def draw_places(total: int, n: int, seed: int) -> list[int]:
    """`n` different places below `total`, every set of them equally likely; all, if there are no more."""
    return random.Random(seed).sample(range(total), min(n, total))


def members_at(rows: DataFrame, groups: Sequence[str], copies: str, picks: DataFrame) -> DataFrame:
    """`picks` with the row of `rows` that holds each place, and `_rest`, the place within that row's copies.

    `rows` are distinct and have the columns `groups` and `copies`; `picks` has `groups` and `_place`.
    The other columns of the two differ in name.  A group's rows are ordered by a hash, then by value.
    """
    chunked = rows.withColumn("_chunk", F.pmod(F.xxhash64(*rows.columns), F.lit(CHUNKS)))
    upto = lambda window: F.sum(copies).over(window.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    inside = (F.col("_place") >= F.col("_to") - F.col("_size")) & (F.col("_place") < F.col("_to"))

    sizes = chunked.groupBy(*groups, "_chunk").agg(F.sum(copies).cast("long").alias(copies))
    sizes = sizes.select(*groups, "_chunk", F.col(copies).alias("_size"), upto(Window.partitionBy(*groups).orderBy("_chunk")).alias("_to"))
    placed = picks.join(sizes, list(groups)).where(inside).withColumn("_place", F.col("_place") - F.col("_to") + F.col("_size")).drop("_size", "_to")

    keys = [*groups, "_chunk"]
    needed = chunked.join(placed.select(*keys).distinct(), keys, "left_semi")
    ordered = needed.withColumns({"_size": F.col(copies), "_to": upto(Window.partitionBy(*keys).orderBy(*rows.columns))})
    return placed.join(ordered, keys).where(inside).withColumn("_rest", F.col("_place") - F.col("_to") + F.col("_size")).drop("_size", "_to", "_chunk", "_place")
