"""Catalog tables: reading by name and declaring typed tables over JSON folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorlake.schemas import FEEDS, ddl


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if missing; its own folder holds no table data
    because every zone table is external (it names its location)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table registered in the catalog, by database and name."""
    return spark.table(qualified(database, table))


def create_external_json_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: T.StructType,
    location: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Declare a typed table over an existing folder of JSON lines.

    The data stays where it is: the table only records columns (with their
    comments), the location and properties.  Dropping the table leaves the
    files in place.  Subfolders are read, so dated landing folders work.
    """
    props = {"classification": "json"}
    props.update(properties or {})
    prop_text = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    table_comment = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    spark.sql(
        f"CREATE TABLE {qualified(database, table)} ({ddl(schema)}) USING json "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'{table_comment} "
        f"TBLPROPERTIES ({prop_text})"
    )


def declare_landing_tables(spark: SparkSession, folders: dict[str, str], database: str) -> DataFrame:
    """Declare the landing feeds as typed tables over their folders of JSON lines.

    `folders` names each feed's folder.  Returns one row per declared column, with
    its table's row count."""
    ensure_database(spark, database)
    rows = []
    for feed, (table, schema, _) in FEEDS.items():
        create_external_json_table(spark, database, table, schema, folders[feed], comment=f"landed {feed} records")
        count = read_catalog_table(spark, database, table).count()
        rows += [(table, f.name, f.dataType.simpleString(), i, count) for i, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, ordinal int, row_count bigint"
    )
