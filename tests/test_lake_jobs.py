"""Jobs that change published tables, and the I/O round trips."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from compare import _key, diff, rows_of_spark
from sensorlake import schemas
from sensorlake.plans import consent, jobs, lake_jobs, pipeline, zones
from sensorlake.sinks.files import append_evolving, write_dataset
from sensorlake.sources import create_external_json_table, read_catalog_table, read_json
from sensorlake.sources.catalog import ensure_database
from sensorlake.sources.landing import Landing
from sensorlake.sources.lines import parsed_feed


def test_upsert_matches_python_merge(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    land = Landing(spark, src)
    store = pipeline.ZoneStore(spark, scratch, database="t_upsert")
    got = lake_jobs.upsert_customers(store, land.customers(), land.lines(), buckets=8).collect()
    fields = schemas.CUSTOMER_FIELDS

    def key(v):
        return (v is not None, v if v is not None else 0)

    winners = {}
    for r in consent.latest_version(land.customers()).collect():
        winners[r["email"]] = ((key(r["lastupdatedate"]), False, None), tuple(r[f] for f in fields) + ("landing",))
    for r in parsed_feed(land.lines(), "customer").where("email IS NOT NULL").collect():
        rank = (key(r["lastupdatedate"]), True, (r["received_at"], r["path"], r["line_no"]))
        cur = winners.get(r["email"])
        if cur is None or rank[:2] > cur[0][:2] or (rank[:2] == cur[0][:2] and (cur[0][2] is None or rank[2] > cur[0][2])):
            winners[r["email"]] = (rank, tuple(r[f] for f in fields) + ("lines",))
    want = sorted((v[1] for v in winners.values()), key=_key)
    have = sorted((tuple(r[f] for f in fields) + (r["source"],) for r in got), key=_key)
    assert want == have
    # Re-running with the same lines changes nothing.
    again = lake_jobs.upsert_customers(store, land.customers(), land.lines(), buckets=8)
    assert sorted((tuple(r) for r in again.collect()), key=_key) == sorted((tuple(r) for r in got), key=_key)


def test_schema_evolution_adds_column_without_rewriting(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    land = Landing(spark, src)
    store = pipeline.ZoneStore(spark, scratch, database="t_evolve")
    pipeline.run(store, land.customers(), land.readings(), None, until="accelerometer_trusted")
    first_files = {p: os.path.getmtime(p) for p in glob.glob(f"{scratch}/accelerometer/trusted/*.json")}
    out = lake_jobs.append_firmware_readings(store, land.customers(), land.lines())
    assert out.columns == [*schemas.ACCELEROMETER_FIELDS, "firmware"]
    for p, m in first_files.items():
        assert os.path.getmtime(p) == m
    trusted = zones.accelerometer_trusted(land.readings(), zones.customer_trusted(land.customers()))
    assert out.where("firmware IS NULL").count() >= trusted.count()
    try:
        append_evolving(spark, out.select(F.col("user").cast("int").alias("timestamp")), ("t_evolve", "accelerometer_trusted"))
        raise AssertionError("a type change must be rejected")
    except TypeError:
        pass


def test_refresh_equals_zones_over_unions(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    land = Landing(spark, src)
    got = jobs.machine_learning_curated_refresh(spark, src)
    readings = land.readings().unionByName(parsed_feed(land.lines(), "accelerometer").select(*schemas.ACCELEROMETER_FIELDS))
    steps = land.steps().unionByName(parsed_feed(land.lines(), "step_trainer").select(*schemas.STEP_TRAINER_FIELDS))
    want = zones.all_zones(land.customers(), readings, steps)["machine_learning_curated"]
    assert diff(rows_of_spark(got), rows_of_spark(want)) is None


def test_step_by_day_prunes_partitions(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    out = jobs.step_trainer_by_day(spark, src)
    day = out.where("reading_day IS NOT NULL").select("reading_day").first()[0]
    one = out.where(F.col("reading_day") == F.lit(day))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "reading_day" in plan
    land = Landing(spark, src)
    trusted = zones.all_zones(land.customers(), land.readings(), land.steps())["step_trainer_trusted"]
    start = (day - dt.date(1970, 1, 1)).days * 86_400_000
    assert one.count() == sum(start <= (r["sensorreadingtime"] or 0) < start + 86_400_000 for r in trusted.collect()) > 0


def test_io_round_trips(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    land = Landing(spark, src)
    steps = land.steps()
    # Inferred read of two folders: numbers come back as bigint.
    write_dataset(steps.limit(50), f"{scratch}/s1/a")
    write_dataset(steps.limit(30), f"{scratch}/s1/b")
    inferred = read_json(spark, [f"{scratch}/s1/a", f"{scratch}/s1/b"])
    assert inferred.count() == 80 and dict(inferred.dtypes)["distancefromobject"] == "bigint"
    # Overwrite twice, read with the declared schema: the same rows once.
    customers = zones.customer_trusted(land.customers())
    for _ in range(2):
        write_dataset(customers, f"{scratch}/w1")
    again = read_json(spark, f"{scratch}/w1", schemas.CUSTOMER)
    assert diff(rows_of_spark(again), rows_of_spark(customers)) is None
    # Registered table read by name.
    ensure_database(spark, "t_io")
    write_dataset(customers, f"{scratch}/w2", table=("t_io", "customer_trusted"))
    assert read_catalog_table(spark, "t_io", "customer_trusted").count() == customers.count()
    # Declared table over existing JSON files, with comments and property.
    create_external_json_table(spark, "t_io", "steps_ext", schemas.STEP_TRAINER, f"{scratch}/s1/a")
    assert spark.table("t_io.steps_ext").count() == 50
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES t_io.steps_ext").collect()}
    assert props.get("classification") == "json"
    comments = [r["comment"] for r in spark.sql("DESCRIBE TABLE t_io.steps_ext").collect()[:3]]
    assert all(comments)
    spark.sql("DROP TABLE t_io.steps_ext")
    assert glob.glob(f"{scratch}/s1/a/*.json")
    # Append a frame lacking a column, then one carrying it: missing values are null.
    cust = land.customers()
    write_dataset(cust.drop("birthday").limit(5), f"{scratch}/w3", table=("t_io", "w3"))
    write_dataset(cust.limit(5), f"{scratch}/w3", table=("t_io", "w3"), mode="append")
    w3 = spark.table("t_io.w3")
    assert "birthday" in w3.columns and w3.count() == 10


def test_purge_withdrawn_removes_counted_rows(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.01")
    land = Landing(spark, src)
    report = {r["email"]: r for r in jobs.consent_withdrawal_purge(spark, src).collect()}
    assert report
    store = pipeline.ZoneStore(spark, scratch, database="t_purge")
    pipeline.run(store, land.customers(), land.readings(), land.steps())
    before_a = store.table("accelerometer_trusted").count()
    before_s = store.table("step_trainer_trusted").count()
    serials = {r["serialnumber"] for r in store.table("customer_curated").where(F.col("email").isin(list(report))).collect()}
    of_withdrawn = sum(r["serialnumber"] in serials for r in store.table("step_trainer_trusted").collect())
    lake_jobs.purge_withdrawn(store, land.customers())
    after_a = store.table("accelerometer_trusted").count()
    after_s = store.table("step_trainer_trusted").count()
    assert before_a - after_a == sum(r["accelerometer_rows"] for r in report.values())
    assert before_s - after_s == of_withdrawn > 0
    emails = list(report)
    assert store.table("accelerometer_trusted").where(F.col("user").isin(emails)).count() == 0
    assert store.table("customer_curated").where(F.col("email").isin(emails)).count() == 0
    lake_jobs.purge_withdrawn(store, land.customers())
    assert store.table("accelerometer_trusted").count() == after_a
    assert store.table("step_trainer_trusted").count() == after_s


def test_names_with_dots_pass_through(spark, scratch):
    """A made-up field `app.version` is kept by filters, joins, publishing and appending."""
    customers = spark.createDataFrame([("a", 1, "1.2"), ("b", None, "1.3")], "email string, sharewithresearchasofdate long, `app.version` string")
    steps = spark.createDataFrame([("s", "2.0"), ("t", "2.1")], "serialnumber string, `app.version` string")
    owners = spark.createDataFrame([("s",), ("s",)], "serialnumber string")
    store = pipeline.ZoneStore(spark, scratch, database="t_dots")
    published = store.publish_zone("customer_trusted", zones.customer_trusted(customers))
    assert [tuple(r) for r in published.collect()] == [("a", 1, "1.2")]
    kept = zones.step_trainer_trusted(steps, owners)
    assert kept.columns == steps.columns and [tuple(r) for r in kept.collect()] == [("s", "2.0")] * 2
    write_dataset(steps.select("serialnumber"), f"{scratch}/steps", table=("t_dots", "steps"))
    write_dataset(steps, f"{scratch}/steps", table=("t_dots", "steps"), mode="append")
    assert sorted((r["app.version"] or "") for r in spark.table("t_dots.steps").collect()) == ["", "", "2.0", "2.1"]


def test_fresh_stores_compress_json(spark, data_dir):
    """A run of its own writes compressed zones with the same rows."""
    land = Landing(spark, os.path.join(data_dir, "sf0.001"))
    store = pipeline.ZoneStore.fresh(spark)
    out = pipeline.run(store, land.customers(), None, None, until="customer_trusted")
    names = os.listdir(store.path("customer_trusted"))
    assert [n for n in names if n.startswith("part-")] and all(n.endswith(".json.gz") for n in names if n.startswith("part-"))
    want = zones.customer_trusted(land.customers())
    assert out.count() == want.count() and out.exceptAll(want).isEmpty()
