"""Zones kept up by signed changes equal zones built anew, after any delivery."""

import json
import os
import random
from collections import Counter

import pytest

from brute import parse_line
from sensorlake import schemas
from sensorlake.plans import consent_changes, pipeline, zones
from sensorlake.sources.landing import Landing

READINGS = "user string, timestamp long, x float, y float, z float"
STEPS = "sensorreadingtime long, serialnumber string, distancefromobject int"


def current(records):
    """The records of each email with its greatest update date."""
    latest = {}
    rank = lambda r: (r["lastupdatedate"] is not None, r["lastupdatedate"] or 0)
    for r in records:
        if r["email"] is not None:
            latest[r["email"]] = max(latest.get(r["email"], (False, 0)), rank(r))
    return [tuple(r[f] for f in schemas.CUSTOMER_FIELDS) for r in records if r["email"] is not None and rank(r) == latest[r["email"]]]


def built(spark, records, readings, steps):
    customers = spark.createDataFrame(current(records), schemas.CUSTOMER)
    return {zone: Counter(map(tuple, df.collect())) for zone, df in zones.all_zones(customers, readings, steps).items()}


def held(store):
    return {zone: Counter(map(tuple, store.table(zone).collect())) for zone in pipeline.ZONE_ORDER}


def reported(changes):
    found = {zone: Counter() for zone in pipeline.ZONE_ORDER}
    for r in changes.collect():
        row = tuple(r[f] for f in consent_changes.FIELDS[r["zone"]])
        assert r["change"] != 0 and row not in found[r["zone"]]
        found[r["zone"]][row] = r["change"]
    return found


def check(logs, before, after, changes):
    for zone in pipeline.ZONE_ORDER:
        total = Counter(before[zone])
        total.update(changes[zone])
        assert {r: n for r, n in total.items() if n} == dict(after[zone]), zone
    assert held(logs.store) == after


def test_random_grants_and_withdrawals(spark):
    """Made-up customers whose consent comes and goes over four deliveries."""
    draw = random.Random(8)

    def record():
        who = draw.randrange(12)
        date = draw.choice([None, 5, 7])
        values = dict.fromkeys(schemas.CUSTOMER_FIELDS) | {"email": draw.choice([f"u{who}"] * 9 + [None]), "serialnumber": draw.choice([f"d{who // 2}"] * 4 + [None])}
        return values | {"customername": draw.choice("ab"), "lastupdatedate": draw.choice([None, *range(6)]), "sharewithresearchasofdate": date}

    records = [record() for _ in range(30)]
    readings = spark.createDataFrame([(draw.choice([f"u{draw.randrange(10)}", None]), draw.choice([None, *range(15)]), 0.5, None, 1.0) for _ in range(80)], READINGS)
    steps = spark.createDataFrame([(draw.choice([None, *range(15)]), draw.choice([f"d{draw.randrange(6)}", None]), draw.choice([None, 3])) for _ in range(50)], STEPS)
    logs = consent_changes.ZoneLogs(pipeline.ZoneStore.fresh(spark))
    logs.start(spark.createDataFrame([tuple(r.values()) for r in records], schemas.CUSTOMER), readings, steps)
    before = built(spark, records, readings, steps)
    assert held(logs.store) == before
    lines = []
    for delivery in range(3):
        new = [record() for _ in range(8)]
        lines += [(f"file{delivery}-{i % 2}", i, "customer", json.dumps(r)) for i, r in enumerate(new)]
        records += new
        after = built(spark, records, readings, steps)
        # Earlier files come again each time.
        changes = logs.deliver(spark.createDataFrame(lines, "path string, line_no int, feed string, body string"), readings, steps)
        check(logs, before, after, reported(changes))
        before = after


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_records(spark, data_dir, folder):
    land = Landing(spark, os.path.join(data_dir, folder))
    logs = consent_changes.ZoneLogs(pipeline.ZoneStore.fresh(spark))
    logs.start(land.customers(), land.readings(), land.steps())
    changes = logs.deliver(land.lines(), land.readings(), land.steps())
    old = [r.asDict() for r in land.customers().collect()]
    parsed = [parse_line("customer", r["body"]) for r in land.lines().where("feed = 'customer'").collect()]
    new = [fields for malformed, fields in parsed if not malformed]
    found = reported(changes)
    assert any(found.values())
    check(logs, built(spark, old, land.readings(), land.steps()), built(spark, old + new, land.readings(), land.steps()), found)
    assert logs.deliver(land.lines(), land.readings(), land.steps()).count() == 0
