"""Dependencies between columns, compared with trying every set in plain Python."""

import os
import random
from collections import Counter
from itertools import combinations

import pytest

from sensorlake.operators import dependencies
from sensorlake.operators.dependencies import find_dependencies
from sensorlake.plans import jobs
from sensorlake.sources.landing import Landing


def expected(rows, columns, share=0.01):
    rows = list(set(rows))
    found = []
    for c, dependent in enumerate(columns):
        others, minimal = [i for i in range(len(columns)) if i != c], []
        for size in range(len(columns)):
            for own in combinations(others, size):
                if any(set(m) <= set(own) for m in minimal):
                    continue
                best = {}
                for (key, _), n in Counter((tuple(r[i] for i in own), r[c]) for r in rows).items():
                    best[key] = max(best.get(key, 0), n)
                if len(rows) - sum(best.values()) <= share * len(rows):
                    minimal.append(own)
                    found.append((",".join(sorted(columns[i] for i in own)), dependent, len(rows) - sum(best.values())))
    return sorted(found)


def test_planted_dependencies(spark):
    draw = random.Random(1)
    rows = []
    for _ in range(600):
        a, b, c = draw.choice([None, *range(6)]), draw.choice(["", None, "x", "y"]), draw.randrange(40)
        rows.append((a, b, c, f"{a}{b}" if draw.random() > 0.004 else "odd", 7, (c or 0) % 5))
    columns = ["a", "b", "c.d", "both", "same", "rest"]
    frame = spark.createDataFrame(rows * 2, "a int, b string, `c.d` int, both string, same int, rest int")
    got = sorted(tuple(r) for r in find_dependencies(frame).collect())
    assert got == expected(rows, columns)
    assert {("a,b", "both"), ("", "same"), ("c.d", "rest")} <= {r[:2] for r in got}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_columns(spark, data_dir, folder):
    land = Landing(spark, os.path.join(data_dir, folder))
    customers = land.customers()
    got = sorted(tuple(r) for r in jobs.customer_dependency_rules(spark, land.folder).collect())
    assert got == expected([tuple(r) for r in customers.collect()], customers.columns)
    assert find_dependencies(customers.limit(0)).count() == len(customers.columns)


@pytest.mark.parametrize("together", [1_000_000, 60])
def test_rows_are_not_repeated_for_every_set(spark, monkeypatch, together):
    draw = random.Random(2)
    rows = [(draw.choice([None, 1, 2]), n // 2, draw.randrange(9), n % 3, draw.randrange(300)) for n in range(900)]
    rows = [(*r, (r[0] or 0) + r[2]) for r in rows]
    columns = ["a", "b", "c", "d", "e", "sum"]
    across, counted = dependencies._exceptions, []
    monkeypatch.setattr(dependencies, "_exceptions", lambda rows, candidates, total: counted.extend(candidates) or across(rows, candidates, total))
    monkeypatch.setattr(dependencies, "TOGETHER", together)
    frame = spark.createDataFrame(rows, "a int, b int, c int, d int, e int, sum int")
    got = sorted(tuple(r) for r in find_dependencies(frame).collect())
    assert got == expected(rows, columns)
    assert together < 1_000_000 or all(own == 0 for own, _ in counted)
