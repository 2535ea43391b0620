"""Quality checks and monitoring over the zone outputs."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import quality
from sensorlake.plans import zones
from sensorlake.runtime import written


def _rules_by_set(rules: DataFrame) -> dict[str, list[tuple[int, str]]]:
    """The stored rules, grouped by ruleset.  The rules table is a small,
    fixed configuration table, so it is read on the driver."""
    grouped: dict[str, list[tuple[int, str]]] = {}
    for r in rules.select("ruleset", "rule_no", "rule").distinct().collect():
        grouped.setdefault(r["ruleset"], []).append((r["rule_no"], r["rule"]))
    return grouped


def evaluate_stored_rules(
    spark: SparkSession, rules: DataFrame, targets: dict[str, DataFrame | list[DataFrame]]
) -> DataFrame:
    """One result row per stored rule, evaluated on the table it names.  A
    ruleset naming no known table gives 'error' rows."""
    rows = []
    for ruleset, items in sorted(_rules_by_set(rules).items()):
        df = targets.get(ruleset)
        if df is None:
            rows += [(ruleset, no, text, None, "error") for no, text in items]
        else:
            rows += quality.evaluate(df, items, ruleset=ruleset)
    return quality.results_frame(spark, rows)


def publish_stored_rules(
    spark: SparkSession,
    rules: DataFrame,
    targets: dict[str, DataFrame],
    results_table: str,
    run_id: str | None = None,
) -> DataFrame:
    """Evaluate and append results under context '<ruleset>_quality_check'
    with one run id, and return the run's rows.  A publishing failure is
    logged, not raised; the rows then come from the evaluation itself."""
    run_id = run_id or uuid.uuid4().hex
    evaluated = evaluate_stored_rules(spark, rules, targets)
    if quality.publish(spark, [tuple(r) for r in evaluated.collect()], results_table, run_id=run_id):
        return spark.table(results_table).where(F.col("run_id") == run_id)
    context = F.concat("ruleset", F.lit("_quality_check")).alias("context")
    return evaluated.select(context, "rule_no", "rule", "observed", "outcome", F.lit(run_id).alias("run_id"))


def profile_zones(counted: dict[str, list[DataFrame]]) -> DataFrame:
    """Rows, nulls and distinct values of every column of every zone, from `zones.counted_zones`."""
    # The training table's frames are joins, which each column would work out anew.
    training = {"machine_learning_curated": [written(frame, "counted-pairs") for frame in counted["machine_learning_curated"]]}
    return reduce(DataFrame.union, (quality.profile(frame, name) for name, frames in (counted | training).items() for frame in frames))


def zone_row_counts(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Rows in every landing table and zone output."""

    def count(name: str, zone: str, df: DataFrame, rows: Column) -> DataFrame:
        return df.agg(F.coalesce(rows, F.lit(0)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), F.lit(zone).alias("zone"), "row_count")

    landing = {"customer_landing": customers, "accelerometer_landing": readings, "step_trainer_landing": steps}
    counts = [count(name, "landing", df, F.count("*")) for name, df in landing.items()]
    zone_of = lambda name: "trusted" if name.endswith("trusted") else "curated"
    counts += [count(name, zone_of(name), frames[0], F.sum("_copies")) for name, frames in zones.counted_zones(customers, readings, steps).items()]
    return reduce(DataFrame.union, counts)
