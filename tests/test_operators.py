"""Operators checked against plain-Python versions on small made-up rows
and on the given tables."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brute import components
from sensorlake.operators.heavy_hitters import heavy_hitters
from sensorlake.operators.kmeans import kmeans
from sensorlake.operators.quality import evaluate, parse_rule
from sensorlake.operators.regression import least_squares
from sensorlake.operators.sessions import gap_sessions
from sensorlake.plans import jobs


def python_sessions(rows, gap):
    out = {}
    by_key = {}
    for k, t in rows:
        if k is not None and t is not None:
            by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = None
        for t in ts:
            if prev is None or t - prev > gap:
                start = t
            out.setdefault((k, start), 0)
            out[(k, start)] += 1
            prev = t
    return out


@pytest.mark.parametrize("chunk", [7, 50, 1000])
def test_sessions_match_python_across_chunk_sizes(spark, chunk):
    rnd = random.Random(7)
    rows = []
    for k in ["hot", "a", "b", None]:
        t = rnd.randint(-100, 100)
        for _ in range(300 if k == "hot" else 40):
            t += rnd.choice([0, 1, 3, 5, 12, 40])
            rows.append((k, t))
    rows += [("a", None)]
    df = spark.createDataFrame(rows, "k string, t bigint")
    got = gap_sessions(df, "k", "t", gap=10, chunk=chunk).collect()
    assert {(r["k"], r["session_start"]): r["readings"] for r in got} == python_sessions(rows, 10)


def test_phone_sessions_sf(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    rows = [(r["user"], r["timestamp"]) for r in spark.read.parquet(f"{src}/accelerometer_landing.parquet").collect()]
    want = python_sessions(rows, 30000)
    got = {(r["user"], r["session_start"]): r["readings"] for r in jobs.phone_sessions(spark, src).collect()}
    assert got == want


def test_household_components_match_union_find(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    cust = spark.read.parquet(f"{src}/customer_landing.parquet").collect()
    nodes = {r["email"] for r in cust if r["email"] is not None}
    edges = [(r["email"], r["serialnumber"]) for r in cust if r["email"] is not None and r["serialnumber"] is not None]
    label = components(edges, nodes)
    got = {r["email"]: (r["household"], r["members"], r["serials"]) for r in jobs.household_components(spark, src).collect()}
    assert {e: v[0] for e, v in got.items()} == label
    sizes = {}
    for e, h in label.items():
        sizes[h] = sizes.get(h, 0) + 1
    serials = {}
    for e, s in edges:
        serials.setdefault(label[e], set()).add(s)
    assert all(v[1] == sizes[v[0]] and v[2] == len(serials.get(v[0], ())) for v in got.values())


def test_kmeans_matches_numpy(spark):
    rnd = np.random.default_rng(3)
    pts = np.round(rnd.normal(size=(400, 3)) * 0.6, 2)
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "x double, y double, z double")
    start = [(0.0, 0.0, -1.0), (1.0, 0.0, -1.0), (-1.0, 0.0, -1.0), (0.0, 0.5, -0.7)]
    got = kmeans(df, ["x", "y", "z"], start, 30)
    centres = np.array(start, dtype=float)
    assign = None
    for _ in range(30):
        d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(4):
            if (assign == k).any():
                centres[k] = pts[assign == k].mean(axis=0)
    for k, centre, n in got:
        assert n == int((assign == k).sum())
        assert np.allclose(centre, centres[k], atol=1e-9)


def test_least_squares_matches_numpy(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(300, 3))
    y = 4 + x @ np.array([1.5, -2.0, 0.25]) + rnd.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)], "x double, y double, z double, d double")
    fit = least_squares(df, "d", ["x", "y", "z"])
    design = np.column_stack([np.ones(300), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose([fit["intercept"], *fit["coefficients"]], beta, atol=1e-9)
    r2 = 1 - ((y - design @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert math.isclose(fit["r2"], r2, rel_tol=1e-9)


def test_heavy_hitters_bounds(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    readings = spark.read.parquet(f"{src}/accelerometer_landing.parquet")
    n = readings.count()
    exact = {r["user"]: r["count"] for r in readings.where(F.col("user").isNotNull()).groupBy("user").count().collect()}
    got = {r["user"]: r["readings_est"] for r in jobs.approx_heavy_users(spark, src).collect()}
    for user, count in exact.items():
        if count >= 0.01 * n:
            assert user in got
        if count < 0.005 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.001 * n
    # a skewed made-up column with many light keys and a hot one
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(20000)]
    hh = heavy_hitters(spark.createDataFrame(rows, "u string").repartition(7), "u", 0.01, k=50).collect()
    assert [r["u"] for r in hh] == ["hot"] and abs(hh[0]["readings_est"] - 3000) <= 23000 / 51


def test_distance_quantiles_within_rank_error(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    steps = spark.read.parquet(f"{src}/step_trainer_landing.parquet").where("serialnumber IS NOT NULL AND distancefromobject >= 0")
    values = {}
    for r in steps.collect():
        values.setdefault(r["serialnumber"], []).append(r["distancefromobject"])
    for r in jobs.approx_distance_quantiles(spark, src).collect():
        v = sorted(values[r["serialnumber"]])
        n = len(v)
        assert r["readings"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    a = spark.read.parquet(f"{src}/accelerometer_landing.parquet").where("timestamp IS NOT NULL")
    from sensorlake.functions import utc_day

    users = {r[0]: r[1] for r in a.groupBy(utc_day(F.col("timestamp"))).agg(F.count_distinct("user")).collect()}
    for r in jobs.approx_distinct_users_per_day(spark, src).collect():
        want = users.get(r["day"], 0)
        assert abs(r["users_est"] - want) <= 0.05 * want


def test_quality_rules(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (None, "b")], "n int, s string")
    rules = [
        (1, "ColumnCount > 0"), (2, "ColumnCount = 3"), (3, "RowCount between 1 and 4"),
        (4, 'IsComplete "n"'), (5, 'Completeness "s" >= 0.75'), (6, 'IsUnique "n"'),
        (7, 'Uniqueness "s" > 0.2'), (8, 'ColumnExists "zz"'), (9, 'IsComplete "zz"'),
        (10, "Completness \"n\" > 0.1"), (11, "ColumnCount >"),
    ]
    got = {r[1]: (r[3], r[4]) for r in evaluate(df, rules, "t")}
    assert got[1] == (2.0, "pass") and got[2] == (2.0, "fail") and got[3] == (4.0, "pass")
    assert got[4] == (0.75, "fail") and got[5] == (0.75, "pass") and got[6] == (0.75, "fail")
    assert got[7] == (0.25, "pass") and got[8] == (0.0, "fail")
    assert got[9] == (None, "error") and got[10] == (None, "error") and got[11] == (None, "error")
    assert parse_rule("RowCount between 1 and 1000000000").bounds == (1.0, 1e9)
    empty = evaluate(df.limit(0), [(1, 'IsComplete "n"')], "t")
    assert empty[0][3:] == (None, "fail")


def test_kmeans_with_many_centres(spark):
    """Work and code grow with the number of centres, not exponentially."""
    points = spark.createDataFrame([(float(i // 2 * 10 + i % 2),) for i in range(32)], "x double")
    clusters = kmeans(points, ["x"], [[i * 10.0] for i in range(16)])
    assert clusters == [(i, [i * 10 + 0.5], 2) for i in range(16)]
