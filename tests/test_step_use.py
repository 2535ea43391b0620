"""The model of step-trainer use recognises it in later recordings."""

import os

import pytest
from pyspark.sql import functions as F

from compare import duck
from sensorlake.plans import jobs, step_use


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_later_windows_are_recognised(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    got = {(r["user"], r["window_start"]): r for r in jobs.step_detection_model(spark, src).collect()}
    want = duck(src).execute(
        """WITH o AS (SELECT * FROM customer_landing WHERE sharewithresearchasofdate IS NOT NULL),
        s AS (SELECT DISTINCT email AS "user", (sensorreadingtime // 5000) * 5000 AS w, true AS used FROM step_trainer_recordings JOIN o USING (serialnumber)),
        r AS (SELECT DISTINCT "user", ("timestamp" // 5000) * 5000 AS w FROM accelerometer_recordings WHERE "user" IN (SELECT email FROM o))
        SELECT r."user", r.w, coalesce(used, false) FROM r LEFT JOIN s ON r."user" = s."user" AND r.w = s.w WHERE r.w >= 1713139200000"""
    ).fetchall()
    assert {(u, w): r for u, w, r in want} == {k: r["in_use"] for k, r in got.items()}
    kinds = [[r["predicted"] == use for r in got.values() if r["in_use"] == use] for use in (True, False)]
    if folder != "odd":
        assert sum(sum(k) / len(k) for k in kinds) / 2 >= 0.75


def test_windows_of_one_kind_teach_nothing(spark):
    readings = spark.range(100).select(F.lit("a").alias("user"), (F.col("id") * 200).alias("timestamp"), *(F.rand(1).cast("float").alias(c) for c in "xyz"))
    customers = spark.createDataFrame([("a", "s", 0)], "email string, serialnumber string, sharewithresearchasofdate long")
    steps = spark.createDataFrame([], "sensorreadingtime long, serialnumber string")
    found = step_use.detect_use(customers, readings, steps, 10_000, "unused")
    assert [(r["window_start"], r["score"]) for r in found.orderBy("window_start").collect()] == [(10_000, 0.0), (15_000, 0.0)]
