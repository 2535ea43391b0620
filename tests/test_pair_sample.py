"""Samples of training pairs, compared with the whole training table."""

import os
from collections import Counter

import pytest

from sensorlake.plans import training, zones
from sensorlake.sources.landing import Landing


def feeds(land):
    return land.customers(), land.readings(), land.steps()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_places_cover_every_pair_once(spark, data_dir, folder):
    """A sample as large as the table is the table, so equally likely places mean equally likely rows."""
    land = Landing(spark, os.path.join(data_dir, folder))
    population = Counter(map(tuple, zones.all_zones(*feeds(land))["machine_learning_curated"].collect()))
    assert Counter(map(tuple, training.sample_pairs(*feeds(land), n=10**6).collect())) == population
    some = Counter(map(tuple, training.sample_pairs(*feeds(land), n=300, seed=4).collect()))
    assert some.total() == min(300, population.total()) and some <= population


def test_shares_and_seeds(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "sf0.01"))
    population = zones.all_zones(*feeds(land))["machine_learning_curated"].select("serialnumber", "user", "sensorreadingtime").collect()
    n = 4000
    first, again, other = (sorted(map(tuple, training.sample_pairs(*feeds(land), n=n, seed=s).collect()), key=str) for s in (1, 1, 2))
    assert first == again != other
    for of_table, of_sample in ((lambda r: r[0], lambda r: r[1]), (lambda r: r[1], lambda r: r[3]), (lambda r: r[2] // 86_400_000, lambda r: r[0] // 86_400_000)):
        whole, drawn = Counter(map(of_table, population)), Counter(map(of_sample, first))
        for value, count in whole.items():
            p = count / len(population)
            assert abs(drawn[value] / n - p) <= 5 * (p * (1 - p) / n) ** 0.5 + 5 / n


def test_no_pairs(spark, data_dir):
    customers, readings, steps = feeds(Landing(spark, os.path.join(data_dir, "sf0.001")))
    assert training.sample_pairs(customers.limit(0), readings, steps).count() == 0
