"""Filters, projections and joins the zone jobs are built from.

The filtering joins keep the multiset semantics of an inner join: a left row
appears once per matching right row.  Instead of shuffling every right row,
the right side is first reduced to one row per key with its multiplicity
(a partial-then-final aggregate, so only distinct keys cross the network),
joined many-to-one, and the left row is repeated by that multiplicity.  The
result is the same multiset as the plain inner join, but the build side is
bounded by the number of distinct keys.

The right side is grouped by the key and a hash of it.  Its rows are then not
yet laid out by the key alone, so Spark exchanges both sides for the join, and
adaptive execution can split a hot key's left rows over several tasks.

These joins look each left row up in a hash table of the distinct keys.  The left
rows are not sorted, so a key with very many of them takes no more memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import named


def require_present(df: DataFrame, column: str) -> DataFrame:
    """Rows where `column` has a value (``WHERE column IS NOT NULL``)."""
    return df.where(named(column).isNotNull())


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail early when a needed column is missing.

    Spark resolves a bare ``user`` to the session user when no such column
    exists, so a missing column would otherwise pass silently.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on paired key lists whose names differ, keeping both sides'
    columns.  Null keys match nothing."""
    require_columns(left, left_keys)
    require_columns(right, right_keys)
    cond = None
    for a, b in zip(left_keys, right_keys, strict=True):
        c = left[a] == right[b]
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def key_counts(df: DataFrame, key: str, alias: str = "_key") -> DataFrame:
    """One row per non-null key value with the number of rows holding it."""
    return (
        df.where(named(key).isNotNull())
        .groupBy(named(key).alias(alias), F.xxhash64(named(key)).alias("_spread"))
        .agg(F.count(F.lit(1)).alias("_copies"))
        .drop("_spread")
    )


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows laid out by `keys`, over as many partitions as Spark shuffles to.

    After a join on a column, Spark groups by this and further columns where the rows are, so a
    hot value is grouped by one task.  Dealt by the further columns, its rows are spread.
    The partitions stay apart however small their rows are, as grouping needs memory per row.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_copies(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows with a match, each once, with the number of matching right rows in `_copies`."""
    require_columns(left, [left_key])
    require_columns(right, [right_key])
    return left.join(key_counts(right, right_key).hint("shuffle_hash"), named(left_key) == F.col("_key"), "inner").drop("_key")


def join_keep_left(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner join used as a filter: left columns only, once per matching
    right row (``SELECT l.* FROM l JOIN r ON l.k = r.k``).  Not a semi-join:
    two right rows with one key double the left row."""
    joined = with_copies(left, right, left_key, right_key)
    repeated = joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int"))))
    return repeated.select(*[named(c) for c in left.columns])


def rows_with_match(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows that have at least one match on the right, each as often as before."""
    keys = key_counts(right, right_key).select("_key").hint("shuffle_hash")
    return left.join(keys, named(left_key) == F.col("_key"), "left_semi")


def matching_rows(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Distinct left rows that have at least one match on the right
    (inner join then ``DISTINCT``, planned as a left-semi join)."""
    return rows_with_match(left, right, left_key, right_key).distinct()


def align_on_time(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    left_columns: Sequence[str],
    right_columns: Sequence[str],
) -> DataFrame:
    """Pair rows of two feeds at exactly equal instants, many to many, with
    no other key.  Output grows with the product of rows per instant; the
    plan is a shuffled equi-join on the instant, and adaptive execution
    splits hot instants across tasks."""
    require_columns(left, [left_time, *left_columns])
    require_columns(right, [right_time, *right_columns])
    l = left.select(*[F.col(c) for c in dict.fromkeys([left_time, *left_columns])])
    r = right.select(F.col(right_time).alias("_t"), *[F.col(c).alias(f"_r_{c}") for c in right_columns])
    joined = l.join(r, F.col(left_time) == F.col("_t"), "inner")
    return joined.select(*[F.col(c) for c in left_columns], *[F.col(f"_r_{c}").alias(c) for c in right_columns])


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over named frames without leaving temp views behind:
    ``sql_over(spark, "SELECT * FROM {t} WHERE a > 0", t=df)``."""
    return spark.sql(query, **frames)
