"""A file layout that serves filters on either of two columns.

Rows are cut into strips by the first column, and each strip into files by the
second.  Every other strip runs backwards, so the rows follow one winding path, and
also a file across two strips spans little of the second column.  A value of the first
column then lies in the files of about one strip, one of the second in one or two
files a strip.  All files get about equally many rows, however often a value occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import named
from sensorlake.runtime import written
from sensorlake.sinks.files import write_dataset


def write_snake(df: DataFrame, path: str, table: tuple[str, str], first: str, second: str, files: int = 128, strips: int = 12) -> None:
    """Write `df` as about `files` Parquet files and register them as a table; a rerun replaces them.

    `second` must be a number.  Readers skip files by the least and greatest values in their footers.
    """
    cut = df.repartitionByRange(strips, named(first), named(second)).select("*", F.spark_partition_id().alias("_strip"), F.monotonically_increasing_id().alias("_row"))
    along = F.when(F.col("_strip") % 2 == 1, -named(second)).otherwise(named(second))
    laid = written(cut, "strips").repartitionByRange(files, "_strip", along, "_row").sortWithinPartitions(named(first), named(second))
    write_dataset(laid.select(*map(named, df.columns)), path, table=table, fmt="parquet")


def file_ranges(table: DataFrame, first: str, second: str) -> DataFrame:
    """Rows of each file of a table, and the range of either column there."""
    rows = table.select(F.col("_metadata.file_name").alias("file"), named(first).alias("a"), named(second).alias("b"))
    return rows.groupBy("file").agg(F.count("*").alias("rows"), F.min("a"), F.max("a"), F.min("b"), F.max("b"))
