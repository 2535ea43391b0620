"""One user or device with most readings is worked on by many tasks, and never sorted by one."""

import re

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import cadence, consent, feeds, inventory, training, zones

ROWS = 40_000
DAY_START = 1_710_028_800_000


@pytest.fixture
def lake(spark, scratch):
    """Made-up feeds: one person's phone and device send everything, at ten instants a second."""
    instants = spark.range(0, ROWS, 1, 4).select((F.col("id") * 100 + DAY_START).alias("at"), (F.col("id") % 7).cast("float").alias("v"))
    one = spark.createDataFrame([("hot", "device", 1, 1)], "email string, serialnumber string, sharewithresearchasofdate long, lastupdatedate long")
    customers = one.select(*(F.col(f.name) if f.name in one.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CUSTOMER.fields))
    tables = {
        "customer_landing": customers,
        "accelerometer_landing": instants.select(F.lit("hot").alias("user"), F.col("at").alias("timestamp"), F.col("v").alias("x"), F.col("v").alias("y"), F.col("v").alias("z")),
        "step_trainer_landing": instants.select(F.col("at").alias("sensorreadingtime"), F.lit("device").alias("serialnumber"), F.lit(1).alias("distancefromobject")),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield scratch, *(spark.read.parquet(f"{scratch}/{name}.parquet") for name in tables)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def grouped_by(df) -> set[str]:
    """The columns by which the plan lays out rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\((.*), \d+\), REPARTITION", plan)}


def sorts(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Sort [")


def test_sample_lays_rows_out_by_instant(lake):
    _, *tables = lake
    sample = training.sample_pairs(*tables, n=50)
    assert grouped_by(sample) == {"t"} and sample.count() == 50


def test_pairs_per_day_are_counted_by_instant(lake):
    _, *tables = lake
    size = training.training_size(*tables)
    assert [(r["pairs"], r["own_pairs"]) for r in size.collect()] == [(ROWS, ROWS)]
    assert grouped_by(size) == {"t"}


def test_pairs_of_a_hot_device_are_counted_by_instant(lake):
    _, *tables = lake
    cross = training.cross_person_pairs(*tables)
    assert [tuple(r) for r in cross.collect()] == [("device", ROWS, 0, 0)]
    assert grouped_by(cross) == {"t"}


def test_windows_of_a_hot_user_are_spread(lake):
    _, customers, readings, _ = lake
    measured = cadence.movement_cadence(readings, customers)
    per_task = measured.groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in per_task) == ROWS // 100 and len(per_task) > 1


def test_training_rows_of_a_hot_customer_are_counted_by_instant(lake):
    _, customers, readings, steps = lake
    curated = zones.customer_curated(zones.customer_trusted(customers), readings)
    phone, device = training.phone_rows(customers, readings), training.device_rows(steps, curated)
    rows = inventory._training_rows(phone, device, customers.select("email", "serialnumber"))
    assert grouped_by(rows) == {"t", "t, serialnumber"}
    assert rows.agg(F.sum("rows")).first()[0] == ROWS


def test_steps_near_readings_are_laid_out_by_instant(lake):
    _, *tables = lake
    near = training.accel_within_tolerance(*tables, tolerance=10)
    assert grouped_by(near) == {"serialnumber, sensorreadingtime", "_u, _t"} and near.count() == ROWS


def test_readings_are_not_sorted_to_meet_customers(spark, lake):
    for joined in (feeds.readings_with_customer_name(spark, lake[0]), feeds.readings_joined_to_customers(spark, lake[0])):
        assert sorts(joined) == 0 and joined.count() == ROWS


def test_trusted_readings_are_not_sorted(lake):
    _, customers, readings, _ = lake
    trusted = zones.accelerometer_trusted(readings, zones.customer_trusted(customers))
    assert sorts(trusted) == 0 and trusted.count() == ROWS


def test_busiest_instants_are_counted_by_instant(lake):
    _, *tables = lake
    top = training.pair_skew_instants(*tables)
    assert grouped_by(top) == {"t"} and [r["pairs"] for r in top.collect()] == [1] * 20


def test_readings_are_not_sorted_to_meet_consent(lake):
    _, customers, readings, _ = lake
    for dated in (consent.readings_with_consent_as_of(readings, customers), consent.accelerometer_after_consent(readings, customers)):
        assert "SortMergeJoin" not in dated._jdf.queryExecution().executedPlan().toString() and dated.count() == ROWS
