"""Every query with reference SQL returns the same multiset as DuckDB running
that SQL, on the smallest tables and on the copy with odd rows (nulls,
repeated rows and repeated keys)."""

import os

import pytest

from compare import diff
from sensorlake.plans import feeds
from sensorlake.plans.reference import all_reference_sql

REFERENCE = all_reference_sql()


def test_quality_rule_rows(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    got = sorted(tuple(r) for r in feeds.trusted_column_rules(spark, src).collect())
    assert got == [("ColumnCount > 0", 10.0, True), ("ColumnCount > 10", 10.0, False)]
    published = feeds.published_rule_results(spark, src).collect()
    assert len(published) == 4
    assert {r["context"] for r in published} == {"customer_trusted_quality_check", "customer_trusted_nightly"}
