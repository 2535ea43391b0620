"""Linking records of the same person without a common key.

Each pair of records is compared field by field.  A field's agreement has a level:
equal, close, ... or unknown where a side lacks the value.  A level speaks for a
link by how much likelier it is among true links than between random records.
The second part is counted on random pairs.  The first is not known beforehand;
expectation-maximisation finds it, and how many records have a partner at all.
No labelled links are needed.

Only pairs that share a blocking key are compared, so work grows with the records
and not with their product.  Each round of the fit is one aggregate over the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Levels of agreement per field: 0 is the best, the last one means unknown.
LEVELS = 5
UNKNOWN = LEVELS - 1


def pattern(levels: Sequence[Column]) -> Column:
    """All fields' levels as one number; null levels are unknown."""
    number = F.lit(0)
    for level in levels:
        number = number * LEVELS + F.coalesce(level, F.lit(UNKNOWN))
    return number.cast("int")


def _digits(number: int, fields: int) -> list[int]:
    return [number // LEVELS ** (fields - 1 - i) % LEVELS for i in range(fields)]


def _shares(counts: dict[int, float], fields: int, prior: float) -> list[list[float]]:
    """How often each field has each level, among the pairs where it is known."""
    found = [[prior] * UNKNOWN for _ in range(fields)]
    for number, count in counts.items():
        for field, level in enumerate(_digits(number, fields)):
            if level != UNKNOWN:
                found[field][level] += count
    return [[c / sum(levels) for c in levels] for levels in found]


@dataclass
class LinkModel:
    """How likely each level is for linked and for random pairs, and the share of records with a partner."""

    linked: list[list[float]]
    random: list[list[float]]
    partners: float
    candidates: int

    def odds(self) -> list[float]:
        """For every pattern, the odds of the pair against `no partner`."""
        fields = len(self.linked)
        prior = self.partners / (1 - self.partners) / self.candidates
        return [
            prior * math.prod(self.linked[f][v] / self.random[f][v] for f, v in enumerate(_digits(number, fields)) if v != UNKNOWN)
            for number in range(LEVELS**fields)
        ]


def link_probability(pairs: DataFrame, model: LinkModel) -> DataFrame:
    """Add `probability`: that a pair is the record's link, the record's other pairs considered.

    `pairs` has `record` and `patterns`, an array of one struct for each `pattern` among the
    record's candidates, with `pairs`, the number of candidates that have it.
    """
    weights = F.array(*map(F.lit, model.odds()))
    weighed = pairs.withColumn("odds", F.transform("patterns", lambda p: F.get(weights, p["pattern"])))
    total = F.aggregate(F.zip_with("odds", "patterns", lambda o, p: o * p["pairs"]), F.lit(1.0), lambda a, b: a + b)
    rows = weighed.select("record", F.inline(F.arrays_zip("patterns", F.transform("odds", lambda o: o / total).alias("probability"))))
    return rows.select("record", "patterns.*", "probability")


def fit_links(pairs: DataFrame, random_pairs: DataFrame, fields: int, records: int, candidates: int, rounds: int = 25) -> LinkModel:
    """Fit a model on compared pairs.

    `pairs` is as in `link_probability`, `random_pairs` has `pattern`.  `records` are to be
    linked to at most one of `candidates` each.  There are at most LEVELS**fields patterns, and
    only their counts come to the driver.  Ends when the share of partners stands still.
    """
    random = _shares(dict(random_pairs.groupBy("pattern").count().collect()), fields, 0.5)
    start = [[0.8, 0.1, 0.05, 0.05]] * fields
    model = LinkModel(start, random, 0.5, candidates)
    for _ in range(rounds):
        expected = dict(link_probability(pairs, model).groupBy("pattern").agg(F.sum(F.col("probability") * F.col("pairs"))).collect())
        partners = min(max(sum(expected.values()) / max(records, 1), 1e-6), 1 - 1e-6)
        done = abs(partners - model.partners) < 1e-4
        model = LinkModel(_shares(expected, fields, 0.01), random, partners, candidates)
        if done:
            break
    return model
