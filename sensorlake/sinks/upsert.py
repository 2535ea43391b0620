"""Upsert by key into a table laid out in hash buckets of the key.

Spark's built-in file tables cannot update rows in place, but they can
replace single partitions.  The table is partitioned by a hash bucket of the
key; an upsert reads only the buckets its changes touch (partition pruning),
picks the winner per key among the stored row and the changes, and replaces
just those buckets (dynamic partition overwrite).  Untouched buckets are not
rewritten, and re-running the same changes gives the same buckets.

A change costs one bucket, however large the table is: the number of buckets
follows from the rows when the table is made, and is kept as a table property.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.runtime import ensure_checkpoint_dir
from sensorlake.sinks.files import replace_partitions
from sensorlake.sources.catalog import qualified

BUCKET = "_bucket"
PROPERTY = "sensorlake.buckets"
#: A bucket of this many customer records is a file of some 10 MB.
ROWS_PER_BUCKET, LEAST_BUCKETS = 100_000, 64


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def bucket_of(key: str | Sequence[str], buckets: int) -> Column:
    cols = [F.col(k) for k in _keys(key)]
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def create_bucketed(
    df: DataFrame, table: tuple[str, str], path: str, key: str | Sequence[str], buckets: int | None = None
) -> None:
    """Write the initial state, partitioned by the key's hash bucket.

    Without `buckets` their number is chosen by the number of rows.
    """
    buckets = buckets or max(LEAST_BUCKETS, df.count() // ROWS_PER_BUCKET)
    (
        df.withColumn(BUCKET, bucket_of(key, buckets))
        .hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .format("parquet")
        .partitionBy(BUCKET)
        .option("path", path)
        .saveAsTable(qualified(*table))
    )
    df.sparkSession.sql(f"ALTER TABLE {qualified(*table)} SET TBLPROPERTIES ('{PROPERTY}' = '{buckets}')")


def upsert(
    spark: SparkSession,
    changes: DataFrame,
    table: tuple[str, str],
    key: str | Sequence[str],
    primary: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
) -> None:
    """Merge `changes` into `table` by `key`.

    Per key (one column or several) the candidate with the greatest
    `primary` columns wins (nulls lowest); on a tie, or with no `primary`
    columns, a change beats the stored row, and among changes the
    greatest `tie_breakers` (columns only the changes carry) win.  Only the
    buckets holding a changed key are read and replaced.
    """
    ensure_checkpoint_dir(spark)
    name = qualified(*table)
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('{PROPERTY}')").first()["value"])
    current = spark.table(name)
    columns = [c for c in current.columns if c != BUCKET]
    staged = changes.select(
        *columns, F.lit(True).alias("_is_change"), *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tie_breakers)]
    )
    touched = staged.select(bucket_of(key, buckets).alias(BUCKET)).distinct()
    existing = current.join(touched, BUCKET, "left_semi").select(
        *columns,
        F.lit(False).alias("_is_change"),
        *[F.lit(None).cast(changes.schema[c].dataType).alias(f"_t{i}") for i, c in enumerate(tie_breakers)],
    )
    candidates = existing.unionByName(staged)
    rank = F.struct(*[F.col(c) for c in primary], F.col("_is_change"), *[F.col(f"_t{i}") for i in range(len(tie_breakers))])
    winners = candidates.groupBy(*_keys(key)).agg(
        F.max(F.struct(rank.alias("r"), F.struct(*columns).alias("row"))).alias("w")
    )
    out = winners.select(*[F.col(f"w.row.{c}").alias(c) for c in columns]).withColumn(BUCKET, bucket_of(key, buckets))
    # Materialise before overwriting the buckets it was read from.
    out = out.checkpoint()
    replace_partitions(out.select(*current.columns), table, [BUCKET])
