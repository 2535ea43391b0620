"""Reports over delivered lines and the fitted models against plain Python."""

import datetime as dt
import json
import math
import os

import numpy as np
import pytest

from brute import BLANK_RE, parse_line
from compare import duck
from sensorlake import schemas
from sensorlake.plans import jobs


def _lines(spark, src):
    return spark.read.parquet(f"{src}/landing_lines.parquet").collect()


def _ms(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(round(ts.timestamp() * 1000))


def _object(body):
    if body is None:
        return None
    try:
        parsed = json.loads(body, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return None
    return parsed[1] if isinstance(parsed, tuple) and parsed[0] == "obj" else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_manifest(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    rows = _lines(spark, src)
    first = {}
    for r in rows:
        k = (r["feed"], r["body"])
        first[k] = min(first.get(k, (r["received_at"], r["path"])), (r["received_at"], r["path"]))
    want = {}
    for r in rows:
        w = want.setdefault(r["path"], [r["feed"], 0, 0, 0, 0])
        w[1] += 1
        empty = r["body"] is None or BLANK_RE.match(r["body"]) is not None
        w[2] += empty
        w[3] += (not empty) and _object(r["body"]) is None
        w[4] += (r["received_at"], r["path"]) > first[(r["feed"], r["body"])]
    got = {
        r["path"]: [r["feed"], r["lines"], r["empty_lines"], r["malformed_lines"], r["repeated_lines"]]
        for r in jobs.landing_file_manifest(spark, src).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_variants(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    declared = {feed: {f.name for f in s.fields} for feed, (_, s, _) in schemas.FEEDS.items()}
    want = {}
    for r in _lines(spark, src):
        obj = _object(r["body"])
        if obj is None:
            continue
        for key in {k for k, _ in obj}:
            want[(r["feed"], key)] = want.get((r["feed"], key), 0) + 1
    got = {}
    for r in jobs.landing_key_variants(spark, src).collect():
        got[(r["feed"], r["key_spelling"])] = r["lines"]
        assert r["key_lower"] == r["key_spelling"].lower()
        assert r["declared"] == (r["key_lower"] in declared[r["feed"]])
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_delivery(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    want = {}
    for r in _lines(spark, src):
        if r["feed"] not in ("accelerometer", "step_trainer"):
            continue
        malformed, fields = parse_line(r["feed"], r["body"])
        instant = fields.get("timestamp" if r["feed"] == "accelerometer" else "sensorreadingtime")
        if malformed or instant is None:
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=math.floor(instant / 86400000))
        delay = _ms(r["received_at"]) - instant
        w = want.setdefault((r["feed"], day), [0, 0, 0, None])
        w[0] += 1
        w[1] += delay > 3600000
        w[2] += delay > 86400000
        w[3] = delay if w[3] is None else max(w[3], delay)
    got = {
        (r["feed"], r["reading_day"]): [r["readings"], r["late_1h"], r["late_24h"], r["max_delay_ms"]]
        for r in jobs.late_delivery_report(spark, src).collect()
    }
    assert got == want


def test_firmware_append(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    out = jobs.accelerometer_schema_evolution(spark, src)
    got = sorted((r["firmware"] for r in out.where("firmware IS NOT NULL").collect()))
    con = duck(src)
    trusted = {}
    for (email,) in con.execute(
        "SELECT email FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL AND email IS NOT NULL"
    ).fetchall():
        trusted[email] = trusted.get(email, 0) + 1
    want = []
    for r in _lines(spark, src):
        if r["feed"] != "accelerometer":
            continue
        malformed, fields = parse_line("accelerometer", r["body"])
        if malformed:
            continue
        fw = [v for k, v in _object(r["body"]) if k.lower() == "firmware"]
        value = fw[0] if len(fw) == 1 else None
        if value is not None and not isinstance(value, str):
            value = json.dumps(value)
        if value is not None:
            want += [value] * trusted.get(fields["user"], 0)
    assert got == sorted(want)
