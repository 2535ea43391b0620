"""Splits by household, and the two halves of delivered lines."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from brute import parse_line, quarantine_reason
from sensorlake.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_person_or_device_is_in_two_splits(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    rows = [tuple(r) for r in jobs.training_split_by_household(spark, src).collect()]
    assert Counter(r[:7] for r in rows) == Counter(tuple(r) for r in jobs.machine_learning_own_device(spark, src).collect())
    home = {r["email"]: r["household"] for r in jobs.household_components(spark, src).collect()}
    parts = defaultdict(set)
    for _, serial, _, user, *_, split in rows:
        digit = sha256(home[user].encode()).hexdigest()[0]
        assert split == ("train" if digit in "0123456789ab" else "validation" if digit in "cd" else "test")
        parts["device", serial].add(split)
        parts["user", user].add(split)
    assert all(len(p) == 1 for p in parts.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_usable_records_are_what_quarantine_leaves(spark, data_dir, folder):
    src = os.path.join(data_dir, folder)
    want = {}
    for r in spark.read.parquet(f"{src}/landing_lines.parquet").collect():
        if quarantine_reason(r["feed"], r["body"]) is None:
            want[r["path"], r["line_no"]] = {k: v for k, v in parse_line(r["feed"], r["body"])[1].items() if v is not None}
    got = jobs.landing_usable_records(spark, src).collect()
    assert len(got) == len(want)
    for r in got:
        fields = {k: v for k, v in r.asDict().items() if k not in ("path", "line_no", "feed") and v is not None}
        assert fields == want[r["path"], r["line_no"]]
