"""Jobs that bring newly delivered lines into published tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import floor_to
from sensorlake.operators.relational import join_keep_left
from sensorlake.plans import pipeline, zones
from sensorlake.runtime import written
from sensorlake.sinks.files import replace_partitions, write_dataset
from sensorlake.sources.catalog import qualified
from sensorlake.sources.lines import parsed_feed, with_keys

DAY = 86_400_000
TRAINING_DAYS = "training_by_day"


def catch_up_consent(store: pipeline.ZoneStore, customers: DataFrame, readings: DataFrame, lines: DataFrame) -> DataFrame:
    """Append the earlier readings of customers whose research consent arrives late.

    Late are delivered customer records with consent whose email has no
    consenting record in `customers`.  Each reading is added once per late record of
    its user.  Users that the published readings already hold are left out, so a rerun
    adds nothing.  Returns the rows added.
    """
    known = zones.customer_trusted(customers).select("email")
    present = store.table("accelerometer_trusted").select(F.col("user").alias("email"))
    late = zones.customer_trusted(parsed_feed(lines, "customer")).where("email IS NOT NULL")
    late = late.join(known.union(present).distinct(), "email", "left_anti")
    added = written(zones.accelerometer_trusted(readings, late), "late-consent")
    write_dataset(added, store.path("accelerometer_trusted"), table=(store.database, "accelerometer_trusted"), fmt=store.fmt, mode="append")
    return added


def _day(instant: str) -> Column:
    return floor_to(F.col(instant), DAY)


def publish_training_days(store: pipeline.ZoneStore, customers: DataFrame, readings: DataFrame, steps: DataFrame) -> None:
    """Write the training table with one partition for each UTC day of reading.

    There can be far more pairs than readings, so they are written where they are built."""
    pairs = zones.all_zones(customers, readings, steps)["machine_learning_curated"]
    write_dataset(
        pairs.withColumn("day_start", _day("sensorreadingtime")), store.path(TRAINING_DAYS),
        table=(store.database, TRAINING_DAYS), fmt="parquet", partition_by=["day_start"], gather=False,
    )


def backfill_training_days(
    store: pipeline.ZoneStore, customers: DataFrame, readings: DataFrame, steps: DataFrame, lines: DataFrame
) -> DataFrame:
    """Bring delivered readings into the table of `publish_training_days`.

    The new size of every day comes from the rows per instant, without building
    pairs.  Pairs are built and written only for days whose size differs from the
    published one: delivered lines only ever add pairs.  A rerun finds no such day.
    Returns (day_start, rows_before, rows_after) of the days rewritten.
    """
    readings = readings.select(*schemas.ACCELEROMETER_FIELDS).union(parsed_feed(lines, "accelerometer").select(*schemas.ACCELEROMETER_FIELDS))
    steps = steps.select(*schemas.STEP_TRAINER_FIELDS).union(parsed_feed(lines, "step_trainer").select(*schemas.STEP_TRAINER_FIELDS))
    tables = zones.all_zones(customers, readings, steps)
    trusted_steps, trusted_readings = (written(tables[t], "backfill") for t in ("step_trainer_trusted", "accelerometer_trusted"))

    per_instant = trusted_steps.groupBy(F.col("sensorreadingtime").alias("t")).agg(F.count("*").alias("s")).join(
        trusted_readings.groupBy(F.col("timestamp").alias("t")).agg(F.count("*").alias("a")), "t"
    )
    after = per_instant.groupBy(_day("t").alias("day_start")).agg(F.sum(F.col("s") * F.col("a")).alias("rows_after"))
    before = store.table(TRAINING_DAYS).groupBy("day_start").agg(F.count("*").alias("rows_before"))
    sizes = after.join(before, "day_start", "left").select("day_start", F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "rows_after")
    changed = written(sizes.where("rows_before != rows_after"), "changed-days")

    def of_changed_days(rows: DataFrame, instant: str) -> DataFrame:
        return rows.withColumn("day_start", _day(instant)).join(changed, "day_start", "left_semi").drop("day_start")

    pairs = zones.machine_learning_curated(of_changed_days(trusted_steps, "sensorreadingtime"), of_changed_days(trusted_readings, "timestamp"))
    replace_partitions(pairs.withColumn("day_start", _day("sensorreadingtime")), (store.database, TRAINING_DAYS), ["day_start"], gather=False)
    return changed


def _undeclared(feed: str) -> Column:
    """Map of a line's non-null values whose key, in lower case, is no column of the feed."""
    declared = [f.name for f in schemas.FEEDS[feed][1].fields]
    entries = F.transform(F.map_entries("obj"), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    extra = F.filter(entries, lambda e: ~e["key"].isin(declared) & e["value"].isNotNull())
    names = F.array_distinct(F.transform(extra, lambda e: e["key"]))
    # Of several spellings of one name, the first with a value gives it.
    return F.map_from_arrays(names, F.transform(names, lambda n: F.get(F.filter(extra, lambda e: e["key"] == n), F.lit(0))["value"]))


def publish_with_undeclared(
    store: pipeline.ZoneStore, customers: DataFrame, readings: DataFrame, lines: DataFrame
) -> DataFrame:
    """Publish delivered customers and step readings that the zone rules keep, with
    the fields that the declared schemas lack as further text columns.

    Returns (zone, field, rows): how many rows have a value in each such field.
    """
    curated = zones.customer_curated(zones.customer_trusted(customers), readings)
    rules = {
        "customer": ("customer_trusted", zones.customer_trusted),
        "step_trainer": ("step_trainer_trusted", lambda rows: join_keep_left(rows, curated, "serialnumber", "serialnumber")),
    }
    reports = []
    for feed, (zone, rule) in rules.items():
        own = with_keys(lines.where(F.col("feed") == feed)).withColumn("undeclared", _undeclared(feed))
        records = parsed_feed(own, feed, keep=("undeclared",)).drop("path", "line_no", "received_at")
        kept = written(rule(records), f"undeclared-{feed}")
        report = kept.select(F.explode(F.map_keys("undeclared")).alias("field")).groupBy("field").agg(F.count("*").alias("rows"))
        names = sorted(r["field"] for r in report.select("field").collect())  # the new columns of the table
        columns = [F.try_element_at("undeclared", F.lit(n)).alias(n) for n in names]
        store.publish_zone(zone, kept.select(*(c for c in kept.columns if c != "undeclared"), *columns))
        reports.append(report.select(F.lit(zone).alias("zone"), "field", "rows"))
    return reports[0].union(reports[1])
