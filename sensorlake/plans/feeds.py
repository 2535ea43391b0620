"""The building blocks of the zone jobs, each applied to the landing feeds.

These jobs show one operator at a time on real feed data: a null filter, a
projection, star projection of one join side, SQL over named frames, the
four kinds of join the zones use, a whole-row distinct, the quality
checks, and sink round trips (JSON rewrite, catalog registration,
partitioned layout).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import quality
from sensorlake.operators.relational import (
    align_on_time,
    join_keep_left,
    join_on_keys,
    matching_rows,
    require_present,
    sql_over,
)
from sensorlake.plans import pipeline, zones
from sensorlake.sinks.files import write_dataset
from sensorlake.sources.catalog import ensure_database, read_catalog_table
from sensorlake.sources.json_files import read_json
from sensorlake.sources.landing import Landing


def public_sharing_customers(spark: SparkSession, source: str) -> DataFrame:
    """Customer records with a public-sharing consent date."""
    return require_present(Landing(spark, source).customers(), "sharewithpublicasofdate")


def reading_axis_z(spark: SparkSession, source: str) -> DataFrame:
    """The z axis of every reading with its user and instant, in that order."""
    readings = Landing(spark, source).readings()
    return readings.select(readings["z"], readings["user"], readings["timestamp"])


def steps_of_registered_devices_sql(spark: SparkSession, source: str) -> DataFrame:
    """Step readings once per customer record holding their serial, keeping
    the step side by star (``SELECT s.*``)."""
    land = Landing(spark, source)
    return sql_over(
        spark,
        "SELECT s.* FROM {steps} s JOIN {customers} c ON s.serialnumber = c.serialnumber",
        steps=land.steps(),
        customers=land.customers(),
    )


def readings_with_customer_name(spark: SparkSession, source: str) -> DataFrame:
    """SQL over two named frames: each reading with the name on every
    customer record of its email."""
    land = Landing(spark, source)
    return sql_over(
        spark,
        "SELECT /*+ SHUFFLE_HASH(c) */ a.user, a.timestamp, a.x, a.y, a.z, c.customername "
        "FROM {readings} a JOIN {customers} c ON a.user = c.email",
        readings=land.readings(),
        customers=land.customers(),
    )


def readings_joined_to_customers(spark: SparkSession, source: str) -> DataFrame:
    """Readings joined to customer records on user = email, keeping both
    sides' columns (fifteen)."""
    land = Landing(spark, source)
    return join_on_keys(land.readings(), land.customers().hint("shuffle_hash"), ["user"], ["email"])


def steps_of_registered_devices(spark: SparkSession, source: str) -> DataFrame:
    """Step readings once per customer record holding their serial."""
    land = Landing(spark, source)
    return join_keep_left(land.steps(), land.customers(), "serialnumber", "serialnumber")


def customers_with_readings(spark: SparkSession, source: str) -> DataFrame:
    """Distinct customer records whose email sent at least one reading."""
    land = Landing(spark, source)
    return matching_rows(land.customers(), land.readings(), "email", "user")


def landing_feeds_on_time(spark: SparkSession, source: str) -> DataFrame:
    """Every step reading paired with every phone reading of the same instant."""
    land = Landing(spark, source)
    return align_on_time(
        land.steps(), land.readings(), "sensorreadingtime", "timestamp",
        schemas.STEP_TRAINER_FIELDS, ["user", "x", "y", "z"],
    )


def sharing_date_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Distinct (public, friends) sharing-date pairs, nulls equal."""
    return Landing(spark, source).customers().select("sharewithpublicasofdate", "sharewithfriendsasofdate").distinct()


COLUMN_RULES = [(1, quality.column_count(">", 0)), (2, quality.column_count(">", 10))]


def trusted_column_rules(spark: SparkSession, source: str) -> DataFrame:
    """Column-count rules (> 0 and > 10) evaluated on the trusted customers."""
    trusted = zones.customer_trusted(Landing(spark, source).customers())
    rows = quality.evaluate(trusted, COLUMN_RULES, "customer_trusted")
    return spark.createDataFrame(
        [(r[2], r[3], r[4] == "pass") for r in rows], "rule string, observed double, passed boolean"
    )


def customer_feed_profile(spark: SparkSession, source: str) -> DataFrame:
    """Rows, nulls and distinct values of every customer feed column."""
    profile = quality.profile(Landing(spark, source).customers(), "customer_landing")
    return profile.select("column_name", "row_count", "null_count", "distinct_count")


def published_rule_results(spark: SparkSession, source: str) -> DataFrame:
    """The column-count results published under two evaluation contexts,
    read back from the results table."""
    trusted = zones.customer_trusted(Landing(spark, source).customers())
    rows = quality.evaluate(trusted, COLUMN_RULES, "customer_trusted")
    store = pipeline.ZoneStore.fresh(spark, "quality")
    run = uuid.uuid4().hex
    for context in ("customer_trusted_quality_check", "customer_trusted_nightly"):
        quality.publish(spark, rows, store.results_name(), context=context, run_id=run)
    results = store.table(store.results_table)
    return results.where(F.col("run_id") == run).select("context", "rule", "observed", "outcome")


def trusted_customers_rewritten(spark: SparkSession, source: str) -> DataFrame:
    """The trusted customers written as JSON twice to one path (overwrite),
    read back with the declared schema: the rows once."""
    trusted = zones.customer_trusted(Landing(spark, source).customers())
    store = pipeline.ZoneStore.fresh(spark, "sink")
    path = store.path("customer_trusted")
    for _ in range(2):
        write_dataset(trusted, path)
    return read_json(spark, path, schemas.CUSTOMER)


def trusted_readings_registered(spark: SparkSession, source: str) -> DataFrame:
    """The trusted readings written and registered as a catalog table, read
    back by name."""
    land = Landing(spark, source)
    trusted = zones.accelerometer_trusted(land.readings(), zones.customer_trusted(land.customers()))
    store = pipeline.ZoneStore.fresh(spark, "sink")
    write_dataset(trusted, store.path("accelerometer_trusted"), table=(store.database, "accelerometer_trusted"))
    return read_catalog_table(spark, store.database, "accelerometer_trusted")


def customer_feed_by_name(spark: SparkSession, source: str) -> DataFrame:
    """The customer feed saved as a catalog table and read by name."""
    store = pipeline.ZoneStore.fresh(spark, "catalog")
    ensure_database(spark, store.database)
    write_dataset(
        Landing(spark, source).customers(), f"{store.root}/customer/landing/",
        table=(store.database, "customer_landing"), fmt="parquet",
    )
    return read_catalog_table(spark, store.database, "customer_landing")


def steps_by_day_number(spark: SparkSession, source: str) -> DataFrame:
    """The step feed laid out in one folder per day number (days since the
    epoch, UTC; nulls in their own folder) and read back whole."""
    steps = Landing(spark, source).steps()
    laid = steps.withColumn("day_number", F.floor(F.col("sensorreadingtime") / F.lit(86_400_000)))
    store = pipeline.ZoneStore.fresh(spark, "sink")
    write_dataset(
        laid, f"{store.root}/step_trainer/by_day_number/", table=(store.database, "steps_by_day_number"),
        fmt="parquet", partition_by=["day_number"],
    )
    return read_catalog_table(spark, store.database, "steps_by_day_number")
