"""The zone rules on a handful of rows that exercise each of their
deliberate semantics: consent as a null test, multiplying filter joins,
whole-row distinct, time-only pairing and exact key matching.

All rows are made up for the test."""

import json

import pytest

from sensorlake import schemas
from sensorlake.plans import pipeline, zones

CUSTOMERS = [
    {"customername": "Ann", "email": "a@example.com", "serialnumber": "SN-1", "sharewithresearchasofdate": 1000},
    {"customername": "Ann", "email": "a@example.com", "serialnumber": "SN-1", "sharewithresearchasofdate": 1000},
    {"customername": "Bo", "email": "b@example.com", "serialnumber": "SN-2", "sharewithresearchasofdate": None, "sharewithpublicasofdate": 1000},
    {"customername": "Cy", "email": "c@example.com", "serialnumber": "SN-3", "sharewithresearchasofdate": 1000},
    {"customername": "Di", "email": "d@example.com", "serialnumber": "SN-1", "sharewithresearchasofdate": 0},
    {"customername": "Ed", "email": None, "serialnumber": "SN-4", "sharewithresearchasofdate": 1000},
    {"customername": "Flo", "email": "f@example.com", "serialnumber": "SN-5", "lastupdatedate": 1, "sharewithresearchasofdate": 9000},
    {"customername": "Flo", "email": "f@example.com", "serialnumber": "SN-5", "lastupdatedate": 2, "sharewithresearchasofdate": 9000},
    {"customername": "Gil", "email": "g@example.com", "serialnumber": "SN-6"},
]
READINGS = [
    ("a@example.com", 2000, 1.0), ("a@example.com", 3000, 2.0), ("b@example.com", 2000, 3.0),
    ("d@example.com", 4000, 4.0), ("f@example.com", 2000, 5.0), ("A@example.com", 2000, 6.0),
    (None, 2000, 7.0), ("z@example.com", 5000, 8.0),
]
STEPS = [(2000, "SN-1", 10), (2000, "SN-2", 20), (3000, "SN-3", 30), (4001, "SN-5", 40), (4000, "SN-5", 50), (2000, None, 60), (2000, "SN-4", 70)]


@pytest.fixture()
def landing(spark):
    customers = spark.createDataFrame(
        [tuple(c.get(f) for f in schemas.CUSTOMER_FIELDS) for c in CUSTOMERS], schemas.CUSTOMER
    )
    readings = spark.createDataFrame([(u, t, x, 0.5, -0.5) for u, t, x in READINGS], schemas.ACCELEROMETER)
    steps = spark.createDataFrame(STEPS, schemas.STEP_TRAINER)
    return customers, readings, steps


def test_golden_multisets(landing):
    z = zones.all_zones(*landing)
    assert sorted(r["customername"] for r in z["customer_trusted"].collect()) == ["Ann", "Ann", "Cy", "Di", "Ed", "Flo", "Flo"]
    assert sorted(r["x"] for r in z["accelerometer_trusted"].collect()) == [1, 1, 2, 2, 4, 5, 5]
    assert sorted(r["customername"] for r in z["customer_curated"].collect()) == ["Ann", "Di", "Flo", "Flo"]
    assert sorted(r["distancefromobject"] for r in z["step_trainer_trusted"].collect()) == [10, 10, 40, 40, 50, 50]
    pairs = sorted((r["distancefromobject"], r["x"]) for r in z["machine_learning_curated"].collect())
    assert pairs == [(10, 1.0)] * 4 + [(10, 5.0)] * 4 + [(50, 4.0)] * 2


def test_curated_is_a_semi_join_and_no_python_in_plans(landing):
    z = zones.all_zones(*landing)
    plan = z["customer_curated"]._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan
    for df in z.values():
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "CartesianProduct" not in text


def test_pipeline_publishes_tables_and_reruns_idempotently(spark, landing, scratch):
    store = pipeline.ZoneStore(spark, scratch, database="golden_zones")
    first = pipeline.run(store, *landing).count()
    again = pipeline.run(store, *landing).count()
    assert first == again == 10
    for name in pipeline.ZONE_ORDER:
        assert spark.catalog.tableExists(f"golden_zones.{name}")
    results = spark.table("golden_zones.quality_results").collect()
    assert {r["context"] for r in results} == set(pipeline.ZONE_ORDER)
    assert all(r["outcome"] == "pass" for r in results)
    # JSON files sit under <root>/<entity>/<zone>/
    files = spark.read.json(f"{scratch}/step_trainer/curated/").count()
    assert files == 10


def test_failed_publish_does_not_block_write(spark, landing, scratch):
    store = pipeline.ZoneStore(spark, scratch, database="golden_pub", results_table="bad name with spaces")
    out = pipeline.run(store, *landing, until="customer_trusted")
    assert out.count() == 7


def test_failing_rule_does_not_block_write(spark, landing, scratch):
    store = pipeline.ZoneStore(spark, scratch, database="golden_rules", rules={"customer_trusted": [(1, "ColumnCount > 99")]})
    out = pipeline.run(store, *landing, until="customer_trusted")
    assert out.count() == 7
    outcomes = [r["outcome"] for r in spark.table("golden_rules.quality_results").collect()]
    assert outcomes == ["fail"]


def test_write_observations_are_recorded(spark, landing, scratch):
    store = pipeline.ZoneStore(spark, scratch, database="golden_obs")
    pipeline.run(store, *landing)
    obs = {(r["table_name"], r["metric"]): r["value"] for r in spark.table("golden_obs.zone_observations").collect()}
    assert obs[("customer_trusted", "rows")] == 7
    assert obs[("machine_learning_curated", "rows")] == 10
    assert obs[("customer_trusted", "non_null:email")] == 6
