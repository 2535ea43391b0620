"""File layout for two filter columns, and movement frequencies."""

import math
import os
from collections import Counter, defaultdict

import pytest

from sensorlake.plans import jobs, zones
from sensorlake.sinks.snake import write_snake
from sensorlake.plans.pipeline import ZoneStore
from sensorlake.sources.landing import Landing

DAY = 86_400_000


def trusted(land):
    return zones.accelerometer_trusted(land.readings(), zones.customer_trusted(land.customers()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_files_serve_both_filters(spark, data_dir, folder):
    land = Landing(spark, os.path.join(data_dir, folder))
    rows = trusted(land).select("user", "timestamp").collect()
    files = jobs.readings_by_person_and_day(spark, land.folder).collect()
    assert sum(f["rows"] for f in files) == len(rows)
    assert min(len(rows), 64) <= len(files) <= 256
    users = {r["user"] for r in rows}
    days = {r["timestamp"] // DAY for r in rows if r["timestamp"] is not None}
    if len(rows) >= 10_000 and len(users) >= 100 and len(days) >= 10:
        per_user = sum(f["first_user"].encode() <= u.encode() <= f["last_user"].encode() for f in files for u in users) / len(users)
        per_day = sum(f["first_time"] is not None and f["first_time"] // DAY <= d <= f["last_time"] // DAY for f in files for d in days) / len(days)
        assert per_user <= len(files) / 4 and per_day <= len(files) / 4


def test_layout_keeps_rows_and_replaces_files(spark, data_dir):
    rows = trusted(Landing(spark, os.path.join(data_dir, "sf0.001")))
    store = ZoneStore.fresh(spark)
    for _ in range(2):
        write_snake(rows, store.path("laid"), (store.database, "laid"), "user", "timestamp")
    laid = store.table("laid")
    assert laid.columns == rows.columns
    assert Counter(map(tuple, laid.collect())) == Counter(map(tuple, rows.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cadence_matches_plain_sums(spark, data_dir, folder):
    land = Landing(spark, os.path.join(data_dir, folder))
    windows = defaultdict(list)
    for r in set(trusted(land).collect()):
        if None not in tuple(r):
            windows[r["user"], r["timestamp"] // 10_000 * 10_000].append(r)
    windows = {key: own for key, own in windows.items() if len(own) >= 25}
    got = {(r["user"], r["window_start"]): r for r in jobs.movement_cadence(spark, land.folder).collect()}
    assert got.keys() == windows.keys()
    for key, own in list(windows.items())[:60]:
        power = dict.fromkeys(range(20, 251, 5), 0.0)
        motion = 0.0
        for axis in "xyz":
            mean = sum(r[axis] for r in own) / len(own)
            parts = [((r["timestamp"] - key[1]) / 1000, r[axis] - mean) for r in own]
            motion += sum(d * d for _, d in parts)
            for f in power:
                a, b = (sum(d * wave(2 * math.pi * f / 100 * t) for t, d in parts) for wave in (math.cos, math.sin))
                power[f] += a * a + b * b
        best = min(f for f, p in power.items() if p >= max(power.values()) * (1 - 1e-9))
        r = got[key]
        assert r["readings"] == len(own)
        assert r["cadence_hz"] == pytest.approx(best / 100)
        assert r["strength"] == pytest.approx(power[best] / len(own) / motion) and 0 <= r["strength"] <= 1


def test_nothing_moves(spark):
    """Made-up readings of a phone lying still, and of one swung once a second."""
    rows = [(u, 200 * i, 0.1, 0.1 if u == "still" else math.sin(0.4 * math.pi * i), -0.3) for u in ("still", "swung") for i in range(50)]
    readings = spark.createDataFrame(rows, "user string, timestamp long, x float, y float, z float")
    customers = spark.createDataFrame([("still", 1), ("swung", 1)], "email string, sharewithresearchasofdate long")
    from sensorlake.plans.cadence import movement_cadence

    got = {r["user"]: (r["cadence_hz"], r["strength"]) for r in movement_cadence(readings, customers).collect()}
    assert got["still"] == (None, None)
    assert got["swung"][0] == 1.0 and got["swung"][1] == pytest.approx(0.5)
