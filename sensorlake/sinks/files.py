"""Writing a zone dataset under a path and registering it as a catalog table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import named
from sensorlake.sources.catalog import qualified

#: A compressed JSON file is read by one task, so none gets more rows than this.
ROWS_PER_FILE = 2_000_000


def write_dataset(
    df: DataFrame,
    path: str,
    table: tuple[str, str] | None = None,
    fmt: str = "json",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    gather: bool = True,
) -> None:
    """Write `df` under `path`; with `table` = (database, name) also register
    it in the catalog as an external table over that path, so later jobs
    read it by name.

    Overwrite is the default, so a rerun replaces the output instead of
    doubling it.  Partition columns (none by default) become one folder per
    value; nulls get their own folder.  A folder's rows are brought together first, so it
    has few files; without `gather` each task writes its own, and no row is moved.  `compression` names a codec; by default
    the format's own applies, which for JSON is none.
    """
    if partition_by and gather:  # few files in each folder; hot values are split over several tasks
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if compression:
        writer = writer.option("compression", compression).option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table is None:
        writer.save(path)
        return
    spark = df.sparkSession
    name = qualified(*table)
    if mode == "append" and spark.catalog.tableExists(f"{table[0]}.{table[1]}"):
        append_evolving(spark, df, table)
        return
    writer.option("path", path).saveAsTable(name)


def replace_partitions(df: DataFrame, table: tuple[str, str], partition_by: Sequence[str], gather: bool = True) -> None:
    """Replace the partitions of a Parquet table that `df` has rows of, and no others.

    Rows are brought together by partition first, so tasks write few files, unless `gather` is false."""
    spark, name = df.sparkSession, qualified(*table)
    # `insertInto` ignores this option and would empty the other partitions; a write to the path heeds it.
    path = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    laid = df.hint("rebalance", *partition_by) if gather else df
    laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    spark.catalog.recoverPartitions(".".join(table))
    spark.catalog.refreshTable(name)


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    return a.simpleString() == b.simpleString()


def append_evolving(spark: SparkSession, df: DataFrame, table: tuple[str, str]) -> None:
    """Append to a catalog table, widening its schema for new columns.

    Columns the table lacks are added with ``ALTER TABLE ... ADD COLUMNS``
    before the append, so existing files are not rewritten and readers by
    name see the new column (null for old rows).  Columns the new data lacks
    are written as null.  A column whose type would change is rejected.
    """
    name = qualified(*table)
    current = spark.table(name).schema
    by_name = {f.name: f for f in current.fields}
    added = []
    for f in df.schema.fields:
        if f.name in by_name:
            if not _same_type(by_name[f.name].dataType, f.dataType):
                raise TypeError(
                    f"column {f.name} of {name} is {by_name[f.name].dataType.simpleString()}, "
                    f"new data has {f.dataType.simpleString()}"
                )
        else:
            added.append(f)
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
    target = spark.table(name).schema
    present = set(df.columns)
    aligned = df.select(
        *[
            (named(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.insertInto(name)
    spark.catalog.refreshTable(name)
