"""The multi-index against comparing every query with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.multi_index import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int, block string"


def exact(vectors, ids, queries, k=20):
    found = {}
    for i in queries:
        scores = (vectors[i] * vectors).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        found[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return found


def search(spark, ids, vectors, extra=(), **settings):
    rows = [(int(i), v.tolist(), 1, "x") for i, v in zip(ids, vectors)] + [(i, v, 1, "x") for i, v in extra]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0, **settings).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


@pytest.mark.parametrize("kind", ["even", "clusters"])
def test_recall_and_scores(spark, kind):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(6000, 24))
    if kind == "clusters":
        vectors = draw.normal(size=(60, 24))[draw.integers(0, 60, 6000)] + vectors / 3
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors[3000:4500] = vectors[3000]  # a quarter are copies
    ids = np.arange(6000) * 5 + 5
    queries = np.flatnonzero(ids % 20 == 0)
    want = exact(vectors, ids, queries)
    got = search(spark, ids, vectors, block=1000, query_block=400, sample=3000)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9
    place = {int(v): i for i, v in enumerate(ids)}
    for q, found in got.items():
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        assert all(abs(s - vectors[place[q]] @ vectors[place[i]]) < 1e-12 for i, s in found)
    copies = [q for q in got if 3000 <= place[q] < 4500]
    assert all([i for i, _ in got[q]] == [i for i, _ in want[q]] for q in copies)


def test_every_query_gets_all_its_places(spark):
    """Also where some of the nearest vectors lie in cells that are not visited."""
    vectors = np.random.default_rng(2).normal(size=(500, 64))
    ids = np.arange(500)
    assert {len(found) for found in search(spark, ids, vectors).values()} == {20}


def test_few_and_unusable_vectors(spark):
    vectors = np.array([[1, 0, 2], [0, 1, 0], [-1, 0, 1], [3, 0, 0]], float)
    ids = np.array([0, 7, 20, 9])
    odd = [(40, None), (60, [0.0, 0.0, 0.0]), (80, [1.0, None, 2.0]), (100, [1.0, float("nan"), 0.0]), (11, [float("inf"), 1.0, 1.0]), (120, []), (140, [1.0]), (None, [1.0, 1.0, 1.0]), (9, [3.0, 0.0, 0.0])]
    assert search(spark, ids, vectors, odd) == exact(vectors, ids, [0, 2])
    assert search(spark, ids[:1], vectors[:1]) == {}
    assert search(spark, ids[1:2], vectors[1:2]) == {}
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
