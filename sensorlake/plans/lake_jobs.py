"""Jobs that change published tables: refreshes, schema evolution, upserts
and day-partitioned layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import field_value, parse_object, utc_day
from sensorlake.operators.relational import join_keep_left
from sensorlake.runtime import written
from sensorlake.plans import consent, pipeline, zones
from sensorlake.sinks.files import append_evolving, write_dataset
from sensorlake.sinks.upsert import create_bucketed, upsert
from sensorlake.sources.catalog import qualified
from sensorlake.sources.lines import parsed_feed


def refresh_training_table(
    store: pipeline.ZoneStore,
    customers: DataFrame,
    readings: DataFrame,
    steps: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Rebuild every zone, and so the training table, in full from the
    landing tables plus newly delivered lines.  Customer curation is
    recomputed too, because new readings can add curated customers."""
    new_readings = parsed_feed(lines, "accelerometer").select(*schemas.ACCELEROMETER_FIELDS)
    new_steps = parsed_feed(lines, "step_trainer").select(*schemas.STEP_TRAINER_FIELDS)
    return pipeline.run(
        store,
        customers,
        readings.select(*schemas.ACCELEROMETER_FIELDS).unionByName(new_readings),
        steps.select(*schemas.STEP_TRAINER_FIELDS).unionByName(new_steps),
    )


def append_with_firmware(
    store: pipeline.ZoneStore, customers: DataFrame, readings: DataFrame, lines: DataFrame
) -> DataFrame:
    """Publish the trusted accelerometer table, then append newly delivered
    readings that carry a firmware field, widening the table's schema."""
    pipeline.run(store, customers, readings, None, until="accelerometer_trusted")
    return append_firmware_readings(store, customers, lines)


def append_firmware_readings(store: pipeline.ZoneStore, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Append delivered readings of trusted customers, with the firmware key
    of their line (matched ignoring case), to the published trusted table.
    The table gains the firmware column first; its files are not rewritten."""
    accel = lines.where(F.col("feed") == "accelerometer").withColumn(
        "firmware", field_value(parse_object(F.col("body")), "firmware")
    )
    new = parsed_feed(accel, "accelerometer", keep=("firmware",))
    trusted = zones.customer_trusted(customers)
    fields = [*schemas.ACCELEROMETER_FIELDS, "firmware"]
    kept = join_keep_left(new.select(*fields), trusted, "user", "email").select(*fields)
    append_evolving(store.spark, kept, (store.database, "accelerometer_trusted"))
    return store.table("accelerometer_trusted")


def upsert_customers(
    store: pipeline.ZoneStore, customers: DataFrame, lines: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Keep one current record per email in a bucketed table (created from
    the landing records on first use) and merge newly delivered customer
    records into it in place."""
    table = (store.database, "customer_current")
    if not store.spark.catalog.tableExists(f"{store.database}.customer_current"):
        current = consent.latest_version(customers).withColumn("source", F.lit("landing"))
        create_bucketed(current, table, f"{store.root}/customer/current/", "email", buckets)
    changes = (
        parsed_feed(lines, "customer")
        .where(F.col("email").isNotNull())
        .withColumn("source", F.lit("lines"))
    )
    upsert(
        store.spark, changes, table, "email",
        primary=["lastupdatedate"], tie_breakers=["received_at", "path", "line_no"],
    )
    return store.spark.table(qualified(*table)).drop("_bucket")


def steps_by_day(store: pipeline.ZoneStore, customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Publish trusted step readings partitioned by UTC day of reading (nulls
    in their own folder) and read the laid-out table back."""
    trusted = zones.all_zones(customers, readings, steps)["step_trainer_trusted"]
    laid = trusted.withColumn("reading_day", utc_day(F.col("sensorreadingtime")))
    write_dataset(
        laid, f"{store.root}/step_trainer/by_day/", table=(store.database, "step_trainer_by_day"),
        fmt="parquet", partition_by=["reading_day"],
    )
    return store.table("step_trainer_by_day").select(*schemas.STEP_TRAINER_FIELDS, "reading_day")


def purge_withdrawn(store: pipeline.ZoneStore, customers: DataFrame) -> DataFrame:
    """Delete the published rows of customers who withdrew research consent.

    Withdrawn emails are those whose latest version has no research date
    although an earlier one had it.  Their readings leave the trusted
    accelerometer table, their records leave the trusted customer table, and
    the step readings of the serials of their curated records leave the
    trusted step table; the curated tables are then rebuilt from what
    remains.  Running it again deletes nothing more.  Returns the rebuilt
    training table.
    """
    withdrawn = consent.withdrawn_customers(customers).select(F.col("email").alias("_w"))
    trusted = store.table("customer_trusted")
    readings = store.table("accelerometer_trusted")
    steps = store.table("step_trainer_trusted")
    curated = store.table("customer_curated")
    serials = (
        curated.join(withdrawn, F.col("email") == F.col("_w"), "left_semi")
        .where(F.col("serialnumber").isNotNull())
        .select(F.col("serialnumber").alias("_s"))
        .distinct()
    )
    kept = {
        "customer_trusted": trusted.join(withdrawn, F.col("email") == F.col("_w"), "left_anti"),
        "accelerometer_trusted": readings.join(withdrawn, F.col("user") == F.col("_w"), "left_anti"),
        "step_trainer_trusted": steps.join(serials, F.col("serialnumber") == F.col("_s"), "left_anti"),
    }
    for name, df in kept.items():
        # Materialise before the table's own files are replaced.
        store.publish_zone(name, written(df, "kept-rows"))
    pipeline.run_customer_curated(store)
    return pipeline.run_machine_learning_curated(store)
