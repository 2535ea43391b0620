"""Jobs on delivered lines, compared with plain-Python counts over the same tables."""

import os
from collections import Counter, defaultdict

import pytest

from brute import parse_line
from compare import diff, rows_of_spark
from sensorlake import schemas
from sensorlake.plans import deliveries, jobs, lake_jobs, pipeline, zones
from sensorlake.sources.landing import Landing


def _delivered(land):
    """Typed fields of every usable line, by feed."""
    found = defaultdict(list)
    for line in land.lines().collect():
        malformed, fields = parse_line(line["feed"], line["body"])
        if not malformed:
            found[line["feed"]].append(fields)
    return found


@pytest.fixture(params=["sf0.001", "odd"])
def land(spark, data_dir, request):
    return Landing(spark, os.path.join(data_dir, request.param))


def test_late_consent(spark, land):
    store = pipeline.ZoneStore.fresh(spark)
    pipeline.run(store, land.customers(), land.readings(), None, until="accelerometer_trusted")
    before = store.table("accelerometer_trusted").count()
    added = deliveries.catch_up_consent(store, land.customers(), land.readings(), land.lines())

    known = {r["email"] for r in land.customers().collect() if r["sharewithresearchasofdate"] is not None}
    late = Counter(r["email"] for r in _delivered(land)["customer"] if r["sharewithresearchasofdate"] is not None and r["email"] not in known)
    want = Counter()
    for r in land.readings().collect():
        if r["user"] is not None:
            want[tuple(r)] += late[r["user"]]
    assert Counter(tuple(r) for r in added.collect()) == +want
    assert store.table("accelerometer_trusted").count() == before + added.count()
    assert deliveries.catch_up_consent(store, land.customers(), land.readings(), land.lines()).count() == 0


def test_backfill_equals_full_refresh(spark, land):
    feeds = land.customers(), land.readings(), land.steps()
    store = pipeline.ZoneStore.fresh(spark)
    deliveries.publish_training_days(store, *feeds)
    size = store.table("training_by_day").count()
    changed = deliveries.backfill_training_days(store, *feeds, land.lines()).collect()
    got = store.table("training_by_day").select(*schemas.TRAINING_FIELDS)
    want = lake_jobs.refresh_training_table(pipeline.ZoneStore.fresh(spark), *feeds, land.lines())
    assert diff(rows_of_spark(got), rows_of_spark(want)) is None
    assert all(r["rows_after"] > r["rows_before"] for r in changed)
    assert sum(r["rows_after"] - r["rows_before"] for r in changed) == got.count() - size
    files = set(store.table("training_by_day").inputFiles())
    assert deliveries.backfill_training_days(store, *feeds, land.lines()).count() == 0
    assert set(store.table("training_by_day").inputFiles()) == files


def test_undeclared_fields_stay(spark, data_dir):
    """Made-up lines: two spellings of one new field, an empty text, an object and a null."""
    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    owner = zones.customer_curated(zones.customer_trusted(land.customers()), land.readings()).where("serialnumber IS NOT NULL").first()
    copies = zones.customer_curated(zones.customer_trusted(land.customers()), land.readings()).where(f"serialnumber = '{owner['serialnumber']}'").count()
    bodies = [
        ("customer", '{"email": "a", "shareWithResearchAsOfDate": 0, "Plan": "", "plan": null, "address": {"city": "x"}, "app.version": "7", "undeclared": 0}'),
        ("customer", '{"email": "b", "shareWithResearchAsOfDate": 1, "PLAN": "gold", "gone": null}'),
        ("customer", '{"email": "c", "dropped": 1}'),
        ("step_trainer", f'{{"serialNumber": "{owner["serialnumber"]}", "Firmware": 2}}'),
        ("step_trainer", '{"serialNumber": "nobody", "other": 2}'),
        ("accelerometer", '{"user": "a", "phone": 2}'),
    ]
    lines = spark.createDataFrame([("f", i, f, b) for i, (f, b) in enumerate(bodies)], "path string, line_no int, feed string, body string")
    store = pipeline.ZoneStore.fresh(spark)
    got = deliveries.publish_with_undeclared(store, land.customers(), land.readings(), lines)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("customer_trusted", "address", 1), ("customer_trusted", "app.version", 1), ("customer_trusted", "plan", 2), ("customer_trusted", "undeclared", 1),
        ("step_trainer_trusted", "firmware", copies),
    ]
    published = {r["email"]: r for r in store.table("customer_trusted").collect()}
    assert {e: (r["plan"], r["app.version"], r["undeclared"]) for e, r in published.items()} == {"a": ("", "7", "0"), "b": ("gold", None, None)}


def test_inventory_counts_every_table(spark, land):
    delivered = _delivered(land)
    records = [(r["email"], r["serialnumber"]) for r in [*land.customers().collect(), *delivered["customer"]] if r["email"] is not None]
    emails, owners = {e for e, _ in records}, defaultdict(set)
    for email, serial in records:
        if serial is not None:
            owners[serial].add(email)
    tables = zones.all_zones(land.customers(), land.readings(), land.steps())
    tables |= {t: land.table(t) for t in ("customer_landing", "accelerometer_landing", "step_trainer_landing", "accelerometer_recordings", "step_trainer_recordings")}
    want = Counter()

    def count(row, name):
        about = {row[k] for k in ("email", "user") if k in row} & emails
        if "email" not in row:
            about |= owners.get(row.get("serialnumber"), set())
        want.update((email, name) for email in about)

    for name, table in tables.items():
        for row in table.collect():
            count(row.asDict(), name)
    for row in (r for rows in delivered.values() for r in rows):
        count(row, "landing_lines")
    got = {(r["email"], r["held_in"]): r["rows"] for r in jobs.customer_data_inventory(spark, land.folder).collect()}
    assert got == dict(want)
