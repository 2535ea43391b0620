"""Rule results reach the results table, and a failed publish loses none."""

import os

from sensorlake.plans import jobs, quality_runs, zones
from sensorlake.sources.landing import Landing


def test_results_are_returned_whether_or_not_they_are_published(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    want = sorted((f"{r.ruleset}_quality_check", r.rule_no, r.rule, r.observed, r.outcome) for r in jobs.quality_rules_evaluate(spark, src).collect())
    land = Landing(spark, src)
    targets = zones.all_zones(land.customers(), land.readings(), land.steps())
    published = jobs.quality_results_publish(spark, src)
    refused = quality_runs.publish_stored_rules(spark, land.rules(), targets, "no_such_database.results")
    assert published.columns == refused.columns
    for results in (published.collect(), refused.collect()):
        assert sorted(tuple(r)[:5] for r in results) == want
        assert len({r.run_id for r in results}) == 1
