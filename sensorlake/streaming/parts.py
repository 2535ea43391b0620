"""Catalog tables that grow by one partition for each micro-batch of a stream.

A batch that runs again after a failure replaces its own partition, so nothing
counts twice.  Aggregates are stored as partial results of each batch and put
together when they are read.  So late rows count however late they are, and the
stream itself keeps no state beyond its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.sources.catalog import qualified

BATCH = "batch"


def create_parts(spark: SparkSession, table: tuple[str, str], schema: T.StructType, path: str) -> None:
    """Declare the table over `path` if it is missing, with the parts that are there."""
    if spark.catalog.tableExists(".".join(table)):
        return
    nothing = spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("bigint"))
    nothing.write.mode("append").partitionBy(BATCH).parquet(path)  # makes sure that the folder exists
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {qualified(*table)} ({columns}, {BATCH} bigint) USING parquet PARTITIONED BY ({BATCH}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(".".join(table))


def write_part(rows: DataFrame, table: tuple[str, str], batch_id: int) -> None:
    """Make `rows` the table's part of that batch; other parts stay as they are."""
    rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {qualified(*table)} PARTITION ({BATCH} = {int(batch_id)}) SELECT * FROM {{rows}}", rows=rows)


def run_batches(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Call `process` with each batch of what is new since the last run, then stop."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def aggregate_parts(
    stream: DataFrame, partial: Callable[[DataFrame], DataFrame], table: tuple[str, str], path: str, checkpoint: str
) -> DataFrame:
    """Store `partial` of each new batch; return all parts, those of earlier runs included."""
    spark = stream.sparkSession
    create_parts(spark, table, partial(spark.createDataFrame([], stream.schema)).schema, path)
    run_batches(stream, checkpoint, lambda batch, batch_id: write_part(partial(batch), table, batch_id))
    return spark.table(qualified(*table))
