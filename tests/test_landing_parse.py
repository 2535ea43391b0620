"""The line parser agrees with a plain-Python parser on every delivered line."""

import os

import pytest

from brute import parse_line
from sensorlake.plans import jobs
from sensorlake.plans.pipeline import ZoneStore
from sensorlake.sources.lines import parse_lines


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_parse_matches_python_json(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    lines = {(r["path"], r["line_no"]): r for r in spark.read.parquet(f"{src}/landing_lines.parquet").collect()}
    parsed = jobs.landing_json_parse(spark, src).collect()
    assert len(parsed) == len(lines)
    bad = []
    for row in parsed:
        src_row = lines[(row["path"], row["line_no"])]
        malformed, fields = parse_line(src_row["feed"], src_row["body"])
        if malformed != row["malformed"]:
            bad.append((src_row["body"], "malformed", row["malformed"]))
            continue
        for name, want in fields.items():
            got = row[name]
            if isinstance(want, float) and got is not None:
                got = float(got)
            if got != want:
                bad.append((src_row["body"], name, got, want))
    assert not bad, bad[:5]


def test_parse_edge_cases(spark):
    # Lines made up for the test: case drift, text numbers, junk values,
    # a key twice in different case, trailing content and truncation.
    bodies = [
        '{"sensorreadingtime":1,"serialnumber":"SN-1","distancefromobject":5}',
        '{"sensorReadingTime":2,"serialNumber":"SN-2","distanceFromObject":6}',
        '{"sensorreadingtime":3,"serialnumber":"SN-3","distancefromobject":"far"}',
        '{"sensorreadingtime":4,"serialnumber":"SN-4","extra":true}',
        '{"sensorreadingtime":5,"serialNumber":"SN-5","serialnumber":"other"}',
        "{broken",
        '{"sensorreadingtime":"7","serialnumber":"SN-7","distancefromobject":1.5}',
        '{"sensorreadingtime":8} {"x":1}',
        "",
    ]
    df = spark.createDataFrame(
        [("f.json", i + 1, "step_trainer", b) for i, b in enumerate(bodies)], "path string, line_no int, feed string, body string"
    )
    got = [(r["malformed"], r["sensorreadingtime"], r["serialnumber"], r["distancefromobject"])
           for r in parse_lines(df).orderBy("line_no").collect()]
    assert got == [
        (False, 1, "SN-1", 5),
        (False, 2, "SN-2", 6),
        (False, 3, "SN-3", None),
        (False, 4, "SN-4", None),
        (False, 5, None, None),
        (True, None, None, None),
        (False, 7, "SN-7", None),
        (True, None, None, None),
        (True, None, None, None),
    ]


def test_what_looks_like_json_is_refused(spark):
    # Lines made up for the test: not JSON though lenient parsers take them, then text fields without text.
    bodies = ["{'a':1}", '{"serialnumber":NaN}', '{"a":1}][{"b":2}', '{"a":1}} {{"b":2}', '{"a":1},{"b":2}', '{"a":1}}', "[]", "null", ' {"serialnumber":"ok"}\n']
    bodies += [f'{{"serialnumber":{v},"distancefromobject":3}}' for v in ("123", "true", '{"a":1}', '["x"]', "null", '"123"', '"true"')]
    df = spark.createDataFrame([("f.json", i, "step_trainer", b) for i, b in enumerate(bodies)], "path string, line_no int, feed string, body string")
    for r in parse_lines(df).collect():
        malformed, fields = parse_line("step_trainer", bodies[r["line_no"]])
        assert (r["malformed"], r["serialnumber"], r["distancefromobject"]) == (malformed, fields.get("serialnumber"), fields.get("distancefromobject")), bodies[r["line_no"]]
