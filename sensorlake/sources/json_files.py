"""Reading JSON-lines folders, with an inferred or a declared schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.runtime import written


def read_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    recursive: bool = True,
    sampling_ratio: float | None = None,
) -> DataFrame:
    """Read JSON lines under one or more folders.

    With no schema the reader infers columns and types from the data (one
    extra pass; `sampling_ratio` bounds it on large inputs).  With a declared
    schema there is no inference pass, types stay stable across deliveries
    and keys the schema does not name are ignored.  Subfolders such as
    ``yyyy/mm/dd`` are read when `recursive` is true.
    """
    reader = spark.read.format("json").option("mode", "PERMISSIVE")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif sampling_ratio is not None:
        reader = reader.option("samplingRatio", str(sampling_ratio))
    if isinstance(paths, str):
        paths = [paths]
    return reader.load(list(paths))


def _as_ddl(schema: str) -> str:
    """The schema of variant values as that of columns; fields of no type or of several are text."""
    types = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}
    # A name is followed by a colon, or stands in backticks.
    schema = re.sub(r"`[^`]*`|\b(OBJECT|VARIANT|VOID)\b(?!\s*:)", lambda m: types.get(m[0], m[0]), schema)
    return re.sub(r"`[^`]*`|\bDECIMAL\(\d+,\s*\d+\)(?!\s*:)", lambda m: m[0] if m[0][0] == "`" else "DOUBLE", schema)


def read_json_once(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read JSON lines with an inferred schema, nested fields included, in one scan.

    `read_json` without a schema reads all files twice.  Here the lines are parsed once into
    variant values and kept as Parquet; their common schema is gathered while they are written.
    Lines that are not JSON objects are left out.  Keys may not differ by case only.
    """
    reader = spark.read.format("json").option("recursiveFileLookup", "true").option("singleVariantColumn", "record")
    records = reader.load([paths] if isinstance(paths, str) else list(paths)).where(F.schema_of_variant("record").startswith("OBJECT"))
    seen = Observation("json-schema")
    stored = written(records.observe(seen, F.schema_of_variant_agg("record").alias("schema")), "json-records")
    schema = _as_ddl(seen.get["schema"])
    if not schema.startswith("STRUCT<") or schema == "STRUCT<>":
        raise ValueError("the files hold no JSON object with fields")
    return stored.select(F.try_variant_get("record", "$", schema).alias("record")).select("record.*")


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    numeric = (T.LongType, T.DoubleType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType()
    return T.StringType()


def read_json_folding_case(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """Read JSON lines with an inferred schema, treating keys that differ
    only in case as one column.

    Deliveries drift between spellings (``serialNumber``, ``serialnumber``),
    which makes plain case-insensitive inference fail.  The schema is
    inferred case-sensitively, spellings are folded to lower case (types
    widened where they disagree), and each line's value is then taken from
    the one key matching a column ignoring case (null when none or several).
    """
    from sensorlake.functions.json import field_value, parse_object, typed_value

    exact = spark.newSession()  # the setting must not reach queries that run at the same time
    exact.conf.set("spark.sql.caseSensitive", "true")
    inferred = read_json(exact, paths, recursive=recursive).schema
    folded: dict[str, T.DataType] = {}
    for f in inferred.fields:
        if f.name == "_corrupt_record":
            continue
        key = f.name.lower()
        folded[key] = _wider(folded[key], f.dataType) if key in folded else f.dataType
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = reader.load([paths] if isinstance(paths, str) else list(paths))
    obj = parse_object(F.col("value"))
    staged = lines.select(obj.alias("obj")).where(F.col("obj").isNotNull())
    cols = []
    for name, dtype in sorted(folded.items()):
        raw = field_value(F.col("obj"), name)
        if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
            value = F.from_json(raw, dtype)
        else:
            value = typed_value(raw, dtype)
        cols.append(value.alias(name))
    return staged.select(*cols)
