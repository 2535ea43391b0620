"""The release's laws, checked from its rows and from the people behind them."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from sensorlake.operators.mondrian import group_points
from sensorlake.plans import jobs, zones
from sensorlake.sources.landing import Landing

EPOCH = dt.date(1970, 1, 1)


def real_date(text):
    for form in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            if text and len(text) == 10:
                return dt.datetime.strptime(text, form).date()
        except ValueError:
            pass
    return None


def day(ms):
    return None if ms is None else EPOCH + dt.timedelta(days=ms // 86_400_000)


def can_be_cut(points, k):
    """Whether a value of one date leaves k people on either side."""
    return any(k <= sum(p[d] <= v for p in points) <= len(points) - k for d in range(3) for v in {p[d] for p in points})


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_groups_keep_the_laws(spark, data_dir, folder):
    land = Landing(spark, os.path.join(data_dir, folder))
    rows = {}
    for r in zones.customer_curated(zones.customer_trusted(land.customers()), land.readings()).collect():
        rows.setdefault(r["email"], []).append(r)
    least = lambda own, get: min((v for v in map(get, own) if v is not None), default=None)
    people = {
        email: (least(own, lambda r: real_date(r["birthday"])), day(least(own, lambda r: r["registrationdate"])), day(least(own, lambda r: r["sharewithresearchasofdate"])))
        for email, own in rows.items()
    }
    people = {email: dates for email, dates in people.items() if None not in dates}
    sent = Counter(r["user"] for r in land.readings().select("user").collect())

    groups = jobs.curated_k_anonymous(spark, land.folder).collect()
    assert (len(people) >= 5) == bool(groups)
    inside = []
    for g in groups:
        box = [(g[f"{d}_from"], g[f"{d}_to"]) for d in ("birth", "registered", "consent")]
        own = [e for e, dates in people.items() if all(a <= v <= b for v, (a, b) in zip(dates, box))]
        assert len(own) == g["people"] >= 5
        assert box == [(min(people[e][d] for e in own), max(people[e][d] for e in own)) for d in range(3)]
        assert g["readings"] == sum(sent[e] for e in own)
        assert not can_be_cut([people[e] for e in own], 5)
        inside += own
    assert not groups or sorted(inside) == sorted(people)


def test_large_boxes_are_cut_alike(spark):
    draw = random.Random(2)
    points = {(draw.randrange(30), draw.randrange(40), min(draw.randrange(60), 5)): draw.choice([1, 1, 1, 9]) for _ in range(700)}
    frame = spark.createDataFrame([(*p, n) for p, n in points.items()], "a int, b int, c int, n long")

    def groups(at_once):
        found = {}
        for r in group_points(frame, "abc", "n", 6, at_once).collect():
            found.setdefault(tuple(r["group"]), set()).add((r["a"], r["b"], r["c"]))
        return set(map(frozenset, found.values()))

    whole = groups(10_000)
    assert sum(map(len, whole)) == len(points) and groups(40) == whole and groups(0) == whole
    assert group_points(frame.limit(1), "abc", "n", 10).count() == 0
