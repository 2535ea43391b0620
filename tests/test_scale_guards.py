"""Hot keys are split, long chains are followed to the end, and odd inputs do not stop a job."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.columns import utc_day
from sensorlake.operators.components import component_labels
from sensorlake.operators.relational import join_keep_left
from sensorlake.plans import consent, devices

SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


#: Names for the rows of a range: one has 70 % of them.
HOT = "CASE WHEN id % 10 < 7 THEN 'hot' ELSE concat('u', id % 500) END"


@pytest.fixture
def split_early(spark):
    old = {k: spark.conf.get(k, None) for k in SPLIT_EARLY}
    for k, v in SPLIT_EARLY.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_is_split_in_a_filtering_join(spark, split_early):
    readings = spark.range(0, 60_000, 1, 8).select(F.expr(HOT).alias("user"), F.rand(1).alias("x"))
    customers = spark.range(500).select(F.concat(F.lit("u"), "id").alias("email")).union(spark.createDataFrame([("hot",), ("hot",)], "email string"))
    joined = join_keep_left(readings, customers, "user", "email")
    assert len(joined.collect()) == 42_000 * 2 + 18_000
    assert "skew=true" in executed_plan(joined)


def test_hot_user_is_split_when_readings_meet_consent(spark, split_early):
    axes = [F.rand(i).cast("float").alias(c) for i, c in enumerate("xyz")]
    readings = spark.range(0, 60_000, 1, 8).select(F.expr(HOT).alias("user"), F.col("id").alias("timestamp"), *axes)
    emails = spark.range(500).select(F.concat(F.lit("u"), "id").alias("email")).union(spark.createDataFrame([("hot",)], "email string"))
    customers = emails.select("email", F.lit(100).cast("long").alias("lastupdatedate"), F.lit(50).cast("long").alias("sharewithresearchasofdate"))
    dated = consent.readings_with_consent_as_of(readings, customers)
    assert Counter(r.consenting for r in dated.collect()) == {False: 100, True: 59_900}
    assert "skew=true" in executed_plan(dated)


def test_hot_device_is_split_when_outliers_are_sought(spark, split_early):
    distance = F.when(F.col("id") == 0, 10_000).otherwise(F.col("id") % 7).cast("int")
    steps = spark.range(0, 60_000, 1, 8).select(F.col("id").alias("sensorreadingtime"), F.expr(HOT).alias("serialnumber"), distance.alias("distancefromobject"))
    outliers = devices.distance_outliers(steps)
    assert [r.sensorreadingtime for r in outliers.collect()] == [0]
    assert "skew=true" in executed_plan(outliers)


def test_long_chain_is_one_component(spark):
    links = spark.range(299).select(F.explode(F.array("id", F.col("id") + 1)).alias("person"), F.col("id").alias("device"))
    labels = component_labels(links.select("person").union(spark.createDataFrame([(999,)], "person long")), links, "person", "device")
    assert {r.person: r.label for r in labels.collect()} == {**{i: 0 for i in range(300)}, 999: 999}


def test_day_of_an_implausible_instant_is_null(spark):
    instants = [0, -1, 1_710_000_000_000, 1_710_000_000_000_000_000, -(2**63), 2**62, None]
    days = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "i int, t long").orderBy("i").select(utc_day(F.col("t"))).collect()]
    assert [d and d.isoformat() for d in days] == ["1970-01-01", "1969-12-31", "2024-03-09", None, None, None, None]


def test_rows_to_purge_are_counted_without_repeating_them(spark):
    names = ["email", "serialnumber", "lastupdatedate", "sharewithresearchasofdate"]
    records = [("a", "s", 1, 5), ("a", "s", 1, 5), ("a", "s", 2, 6), ("a", None, 9, None), ("b", "s", 1, 5), ("c", "t", 1, None), (None, "s", 1, 5)]
    made = [{**dict.fromkeys(schemas.CUSTOMER_FIELDS), **dict(zip(names, r, strict=True))} for r in records]
    customers = spark.createDataFrame([tuple(r[f] for f in schemas.CUSTOMER_FIELDS) for r in made], schemas.CUSTOMER)
    readings = spark.createDataFrame([(u, 1, 0.0, 0.0, 0.0) for u in ["a"] * 4 + ["b", "c", None]], schemas.ACCELEROMETER)
    steps = spark.createDataFrame([(1, s, 7) for s in ["s", "s", "t", None]], schemas.STEP_TRAINER)
    report = consent.withdrawal_purge_report(customers, readings, steps)
    # Three trusted records of `a`; the serial is in two distinct records of `a` and one of `b`.
    assert [tuple(r) for r in report.collect()] == [("a", 9, 12, 6)]
    assert "Generate" not in executed_plan(report)
