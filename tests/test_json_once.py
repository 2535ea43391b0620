"""One-scan reading of JSON files gives what the two-pass reader gives."""

import json

import pytest

from sensorlake.sources.json_files import read_json, read_json_once

#: Made-up lines: nested objects, lists, a field of two types, one that is always null, names like types.
LINES = [
    {"id": 1, "name": "a", "place": {"lat": 1.5, "tags": ["x", "y"], "deep": {"n": 2**40}}, "mixed": 1, "VOID": 3, "app.version": "1", "ok": True},
    {"id": 2, "place": {"lat": 2, "deep": None}, "mixed": "two", "never": None, "list": [{"k": 1}, {"k": None}]},
    {"id": None, "name": "ü\n", "VOID": None, "decimal": 0.123},
]


def plain(df):
    return sorted((json.dumps(r.asDict(recursive=True), sort_keys=True) for r in df.collect()))


def test_same_columns_and_values(spark, scratch):
    spark.createDataFrame([(json.dumps(line),) for line in LINES], "value string").repartition(3).write.text(f"{scratch}/j")
    once, twice = read_json_once(spark, f"{scratch}/j"), read_json(spark, f"{scratch}/j")
    assert once.schema == twice.schema
    assert plain(once) == plain(twice)


def test_lines_that_are_no_objects(spark, scratch):
    spark.createDataFrame([("[1]",), ('{"a": 1}',), ("{broken",), ("7",)], "value string").write.text(f"{scratch}/j")
    assert [tuple(r) for r in read_json_once(spark, f"{scratch}/j").collect()] == [(1,)]
    spark.createDataFrame([("7",)], "value string").write.text(f"{scratch}/none")
    with pytest.raises(ValueError):
        read_json_once(spark, f"{scratch}/none")
