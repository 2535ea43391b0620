"""Runnable jobs: each takes a SparkSession and the folder that holds the
landing tables (as Parquet) and returns the job's result as a DataFrame.

Jobs that publish zone tables write them under a fresh folder inside the
cluster's shared folder (``spark.checkpoint.dir``) and register them in a
catalog database of that run's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.dependencies import find_dependencies
from sensorlake.plans import cadence, consent, consent_changes, daily_summaries, deliveries, devices, inventory, landing, motion, pipeline, quality_runs, research_release, shop_links, step_use, training, zones
from sensorlake.runtime import new_run_folder
from sensorlake.sinks.snake import file_ranges, write_snake
from sensorlake.sources.landing import Landing

#: The model of step-trainer use learns from recordings before this instant, 2024-04-15.
LEARN_UNTIL = 1_713_139_200_000


def _run_until(spark: SparkSession, source: str, until: str) -> DataFrame:
    land = Landing(spark, source)
    store = pipeline.ZoneStore.fresh(spark)
    return pipeline.run(store, land.customers(), land.readings(), land.steps(), until=until)


def customer_trusted(spark: SparkSession, source: str) -> DataFrame:
    """Trusted customer zone: landing records with a research-consent date."""
    return _run_until(spark, source, "customer_trusted")


def accelerometer_trusted(spark: SparkSession, source: str) -> DataFrame:
    """Trusted accelerometer zone: readings of consenting customers' emails."""
    return _run_until(spark, source, "accelerometer_trusted")


def customer_curated(spark: SparkSession, source: str) -> DataFrame:
    """Curated customers: distinct trusted records with trusted readings."""
    return _run_until(spark, source, "customer_curated")


def step_trainer_trusted(spark: SparkSession, source: str) -> DataFrame:
    """Trusted step-trainer zone: readings of curated customers' devices."""
    return _run_until(spark, source, "step_trainer_trusted")


def machine_learning_curated(spark: SparkSession, source: str) -> DataFrame:
    """Training table: trusted step and phone readings at equal instants."""
    return _run_until(spark, source, "machine_learning_curated")


def landing_to_curated_run(spark: SparkSession, source: str) -> DataFrame:
    """All five zone jobs in order from the landing tables; the training table."""
    return _run_until(spark, source, "machine_learning_curated")


# ---------------------------------------------------------------- reports
# Each job reads the landing tables it needs and returns a lazy plan.


def _land(spark: SparkSession, source: str) -> Landing:
    return Landing(spark, source)


def accelerometer_daily_by_user(spark: SparkSession, source: str) -> DataFrame:
    """Daily motion summary per phone user."""
    return motion.daily_by_user(_land(spark, source).readings())


def accelerometer_deduplicated(spark: SparkSession, source: str) -> DataFrame:
    """Distinct readings with their number of deliveries."""
    return motion.deduplicated(_land(spark, source).readings())


def accelerometer_resample_1s(spark: SparkSession, source: str) -> DataFrame:
    """Readings downsampled to one row per user and second."""
    return motion.resample_1s(_land(spark, source).readings())


def phone_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Phone use sessions separated by more than 30 s of silence."""
    return motion.phone_sessions(_land(spark, source).readings())


def reading_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Users with several different readings at one instant."""
    return motion.reading_conflicts(_land(spark, source).readings())


def top_users_by_readings(spark: SparkSession, source: str) -> DataFrame:
    """The ten users with most readings and their share."""
    return motion.top_users(_land(spark, source).readings())


def approx_heavy_users(spark: SparkSession, source: str) -> DataFrame:
    """Users with at least 1% of all readings, by a bounded-memory summary."""
    return motion.heavy_users(_land(spark, source).readings())


def timestamp_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Sensor readings per feed by class of instant."""
    land = _land(spark, source)
    return motion.timestamp_anomalies(land.readings(), land.steps())


def customer_latest_version(spark: SparkSession, source: str) -> DataFrame:
    """The current record of each customer email."""
    return consent.latest_version(_land(spark, source).customers())


def customer_consent_history(spark: SparkSession, source: str) -> DataFrame:
    """Research-consent validity intervals per email."""
    return consent.consent_history(_land(spark, source).customers())


def readings_with_consent_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Readings with the consent state in force at their instant."""
    land = _land(spark, source)
    return consent.readings_with_consent_as_of(land.readings(), land.customers())


def consent_withdrawal_purge(spark: SparkSession, source: str) -> DataFrame:
    """Withdrawn customers and the trusted rows the purge removes.

    Publishes the zones, fixes the report (checkpointed) before anything is
    deleted, deletes those rows from the published trusted tables, rebuilds
    the curated ones, and returns the report.  Running the purge again
    deletes nothing more.
    """
    from sensorlake.plans import lake_jobs
    from sensorlake.runtime import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    land = _land(spark, source)
    store = pipeline.ZoneStore.fresh(spark)
    pipeline.run(store, land.customers(), land.readings(), land.steps())
    report = consent.withdrawal_purge_report(land.customers(), land.readings(), land.steps()).checkpoint()
    lake_jobs.purge_withdrawn(store, land.customers())
    return report


def accelerometer_after_consent(spark: SparkSession, source: str) -> DataFrame:
    """Trusted readings taken at or after the consent date."""
    land = _land(spark, source)
    return consent.accelerometer_after_consent(land.readings(), land.customers())


def readings_before_consent(spark: SparkSession, source: str) -> DataFrame:
    """Per consenting customer, trusted readings from before consent."""
    land = _land(spark, source)
    return consent.readings_before_consent(land.readings(), land.customers())


def consent_rate_by_registration_month(spark: SparkSession, source: str) -> DataFrame:
    """Consent rate by registration month."""
    return consent.consent_rate_by_registration_month(_land(spark, source).customers())


def customer_version_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Customers delivered in several differing versions."""
    return consent.version_conflicts(_land(spark, source).customers())


def consent_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Distinct customers at each stage up to the training table."""
    land = _land(spark, source)
    return consent.consent_funnel(land.customers(), land.readings(), land.steps())


def readings_rollup_day_consent(spark: SparkSession, source: str) -> DataFrame:
    """Readings per day by consent status with subtotals."""
    land = _land(spark, source)
    return consent.readings_rollup_day_consent(land.readings(), land.customers())


def curated_pseudonymized(spark: SparkSession, source: str) -> DataFrame:
    """Curated customers without personal data."""
    land = _land(spark, source)
    return consent.curated_pseudonymized(land.customers(), land.readings())


def shared_serial_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Devices registered to several customers."""
    land = _land(spark, source)
    return devices.shared_serial_numbers(land.customers(), land.steps())


def orphan_step_serials(spark: SparkSession, source: str) -> DataFrame:
    """Step serials that belong to no customer."""
    land = _land(spark, source)
    return devices.orphan_step_serials(land.steps(), land.customers())


def orphan_accelerometer_users(spark: SparkSession, source: str) -> DataFrame:
    """Accelerometer users that match no customer email."""
    land = _land(spark, source)
    return devices.orphan_accelerometer_users(land.readings(), land.customers())


def email_variant_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Emails that differ only by case or surrounding blanks."""
    land = _land(spark, source)
    return devices.email_variant_collisions(land.customers(), land.readings())


def household_components(spark: SparkSession, source: str) -> DataFrame:
    """Households of emails linked by shared serial numbers."""
    return devices.household_components(_land(spark, source).customers())


def consenting_without_phone_data(spark: SparkSession, source: str) -> DataFrame:
    """Consenting device owners with no phone readings."""
    land = _land(spark, source)
    return devices.consenting_without_phone_data(land.customers(), land.readings(), land.steps())


def daily_active_devices(spark: SparkSession, source: str) -> DataFrame:
    """Distinct devices and users per day, overall and trusted."""
    land = _land(spark, source)
    return devices.daily_active_devices(land.steps(), land.readings(), land.customers())


def step_distance_daily_by_device(spark: SparkSession, source: str) -> DataFrame:
    """Daily distance summary per device."""
    return devices.step_distance_daily(_land(spark, source).steps())


def distance_outliers_by_device(spark: SparkSession, source: str) -> DataFrame:
    """Readings far from their device's usual distance."""
    return devices.distance_outliers(_land(spark, source).steps())


def trainer_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Step-trainer use sessions."""
    return devices.trainer_sessions(_land(spark, source).steps())


def approx_distance_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 95th percentile of distance per device."""
    return devices.distance_quantiles(_land(spark, source).steps())


def approx_distinct_users_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct users and devices per day."""
    land = _land(spark, source)
    return devices.approx_distinct_per_day(land.readings(), land.steps())


def machine_learning_own_device(spark: SparkSession, source: str) -> DataFrame:
    """Training pairs of a device and its owner's phone."""
    land = _land(spark, source)
    return training.machine_learning_own_device(land.customers(), land.readings(), land.steps())


def ml_cross_person_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Per device, training pairs with someone else's phone."""
    land = _land(spark, source)
    return training.cross_person_pairs(land.customers(), land.readings(), land.steps())


def ml_pair_skew_instants(spark: SparkSession, source: str) -> DataFrame:
    """The instants producing the most training pairs."""
    land = _land(spark, source)
    return training.pair_skew_instants(land.customers(), land.readings(), land.steps())


def machine_learning_curated_size(spark: SparkSession, source: str) -> DataFrame:
    """Training pairs per day, before building the table."""
    land = _land(spark, source)
    return training.training_size(land.customers(), land.readings(), land.steps())


def step_nearest_accel_asof(spark: SparkSession, source: str) -> DataFrame:
    """Each trusted step reading with its owner's latest phone reading."""
    land = _land(spark, source)
    return training.nearest_accel_asof(land.customers(), land.readings(), land.steps())


def step_accel_within_tolerance(spark: SparkSession, source: str) -> DataFrame:
    """Step and owner phone readings within 100 ms."""
    land = _land(spark, source)
    return training.accel_within_tolerance(land.customers(), land.readings(), land.steps())


def training_split_by_household(spark: SparkSession, source: str) -> DataFrame:
    """Own-device training pairs split so that no household is in two parts."""
    land = _land(spark, source)
    return training.split_by_household(land.customers(), land.readings(), land.steps())


def device_clock_offset(spark: SparkSession, source: str) -> DataFrame:
    """How far each step trainer's clock is from its owners' phones."""
    land = _land(spark, source)
    return training.clock_offsets(land.customers(), land.readings(), land.steps())


def motion_kmeans(spark: SparkSession, source: str) -> DataFrame:
    """Four motion clusters of trusted readings."""
    land = _land(spark, source)
    return training.motion_kmeans(spark, land.customers(), land.readings())


def distance_from_motion_regression(spark: SparkSession, source: str) -> DataFrame:
    """Linear fit of distance on paired phone axes."""
    land = _land(spark, source)
    return training.distance_regression(spark, land.customers(), land.readings(), land.steps())


def step_detection_model(spark: SparkSession, source: str) -> DataFrame:
    """Step-trainer use recognised from phone motion, in recordings after those learned from."""
    land = _land(spark, source)
    recordings = land.table("accelerometer_recordings"), land.table("step_trainer_recordings")
    model = f"{new_run_folder(spark, 'models')}/step-use"
    return step_use.detect_use(land.customers(), *recordings, LEARN_UNTIL, model)


def landing_json_parse(spark: SparkSession, source: str) -> DataFrame:
    """Typed records of delivered JSON lines, written to a table together with the lines."""
    return landing.publish_parsed(pipeline.ZoneStore.fresh(spark, "parsed"), _land(spark, source).lines())


def landing_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Delivered lines that cannot be used, with a reason, written to the
    quarantine folder per feed with counts per reason published."""
    store = pipeline.ZoneStore.fresh(spark, "quarantine")
    return landing.publish_quarantine(store, _land(spark, source).lines())


def landing_usable_records(spark: SparkSession, source: str) -> DataFrame:
    """Delivered lines that the quarantine lets through, as typed records,
    written to one table per feed; the other lines go to the quarantine."""
    store = pipeline.ZoneStore.fresh(spark, "delivered")
    return landing.publish_usable(store, _land(spark, source).lines())


def landing_key_variants(spark: SparkSession, source: str) -> DataFrame:
    """Key spellings seen per feed."""
    return landing.key_variants(_land(spark, source).lines())


def landing_file_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Per landed file line counts."""
    return landing.file_manifest(_land(spark, source).lines())


def landing_redelivered_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines delivered in several files."""
    return landing.redelivered_lines(_land(spark, source).lines())


def late_delivery_report(spark: SparkSession, source: str) -> DataFrame:
    """How late sensor readings land."""
    return landing.late_delivery(_land(spark, source).lines())


def _zone_targets(land: Landing) -> dict[str, list[DataFrame]]:
    return zones.counted_zones(land.customers(), land.readings(), land.steps())


def quality_rules_evaluate(spark: SparkSession, source: str) -> DataFrame:
    """Stored quality rules evaluated on the zone outputs."""
    land = _land(spark, source)
    return quality_runs.evaluate_stored_rules(spark, land.rules(), _zone_targets(land))


def quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Column profile of the five zone outputs."""
    return quality_runs.profile_zones(_zone_targets(_land(spark, source)))


def quality_results_publish(spark: SparkSession, source: str) -> DataFrame:
    """Publish the zones, evaluate the stored rules on them and append the
    results to a results table; returns that run's results."""
    land = _land(spark, source)
    store = pipeline.ZoneStore.fresh(spark, "quality")
    pipeline.run(store, land.customers(), land.readings(), land.steps())
    zone_tables = {name: store.table(name) for name in pipeline.ZONE_ORDER}
    return quality_runs.publish_stored_rules(spark, land.rules(), zone_tables, store.results_name())


def zone_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows in every landing table and zone output."""
    land = _land(spark, source)
    return quality_runs.zone_row_counts(land.customers(), land.readings(), land.steps())


def machine_learning_curated_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Training table rebuilt in full from landing tables plus delivered lines."""
    from sensorlake.plans import lake_jobs

    land = _land(spark, source)
    return lake_jobs.refresh_training_table(
        pipeline.ZoneStore.fresh(spark), land.customers(), land.readings(), land.steps(), land.lines()
    )


def accelerometer_schema_evolution(spark: SparkSession, source: str) -> DataFrame:
    """Trusted readings after appending delivered readings with a firmware field."""
    from sensorlake.plans import lake_jobs

    land = _land(spark, source)
    return lake_jobs.append_with_firmware(pipeline.ZoneStore.fresh(spark), land.customers(), land.readings(), land.lines())


def customer_upsert_from_lines(spark: SparkSession, source: str) -> DataFrame:
    """Current customer table after merging delivered customer records."""
    from sensorlake.plans import lake_jobs

    land = _land(spark, source)
    return lake_jobs.upsert_customers(pipeline.ZoneStore.fresh(spark), land.customers(), land.lines())


def step_trainer_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Trusted step readings laid out by day, read back."""
    from sensorlake.plans import lake_jobs

    land = _land(spark, source)
    return lake_jobs.steps_by_day(pipeline.ZoneStore.fresh(spark), land.customers(), land.readings(), land.steps())


def consent_purge_apply(spark: SparkSession, source: str) -> DataFrame:
    """Publish all zones, delete the rows of customers who withdrew research
    consent, rebuild the curated zones and return the training table."""
    from sensorlake.plans import lake_jobs

    land = _land(spark, source)
    store = pipeline.ZoneStore.fresh(spark)
    pipeline.run(store, land.customers(), land.readings(), land.steps())
    return lake_jobs.purge_withdrawn(store, land.customers())


def late_consent_catchup(spark: SparkSession, source: str) -> DataFrame:
    """Earlier readings of customers whose consent arrives with delivered records,
    appended to the trusted readings."""
    land = _land(spark, source)
    store = pipeline.ZoneStore.fresh(spark)
    pipeline.run(store, land.customers(), land.readings(), land.steps(), until="accelerometer_trusted")
    return deliveries.catch_up_consent(store, land.customers(), land.readings(), land.lines())


def training_table_day_backfill(spark: SparkSession, source: str) -> DataFrame:
    """The days of the training table that delivered readings change, before and after."""
    land = _land(spark, source)
    store = pipeline.ZoneStore.fresh(spark)
    deliveries.publish_training_days(store, land.customers(), land.readings(), land.steps())
    return deliveries.backfill_training_days(store, land.customers(), land.readings(), land.steps(), land.lines())


def trusted_undeclared_fields(spark: SparkSession, source: str) -> DataFrame:
    """Fields beyond the declared schemas in the trusted delivered records."""
    land = _land(spark, source)
    return deliveries.publish_with_undeclared(pipeline.ZoneStore.fresh(spark), land.customers(), land.readings(), land.lines())


def customer_data_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Rows about each customer in every table of the lake."""
    land = _land(spark, source)
    recordings = land.table("accelerometer_recordings"), land.table("step_trainer_recordings")
    return inventory.customer_inventory(land.customers(), land.readings(), land.steps(), land.lines(), *recordings)


def consent_changes_all_zones(spark: SparkSession, source: str) -> DataFrame:
    """Rows that each zone gains and loses with the delivered customer records."""
    land = _land(spark, source)
    logs = consent_changes.ZoneLogs(pipeline.ZoneStore.fresh(spark))
    logs.start(land.customers(), land.readings(), land.steps())
    return logs.deliver(land.lines(), land.readings(), land.steps())


def shop_registrations_linked(spark: SparkSession, source: str) -> DataFrame:
    """The customer account behind each hand-typed shop registration."""
    land = _land(spark, source)
    return shop_links.link_registrations(land.table("shop_registrations"), land.customers())


def training_pairs_sample(spark: SparkSession, source: str) -> DataFrame:
    """A uniform sample of 10,000 training pairs."""
    land = _land(spark, source)
    return training.sample_pairs(land.customers(), land.readings(), land.steps())


def curated_k_anonymous(spark: SparkSession, source: str) -> DataFrame:
    """Curated customers' dates in groups of at least five people."""
    land = _land(spark, source)
    return research_release.k_anonymous_customers(land.customers(), land.readings())


def customer_dependency_rules(spark: SparkSession, source: str) -> DataFrame:
    """Which customer columns determine which others."""
    return find_dependencies(_land(spark, source).customers())


def feed_profile_from_daily_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Weekly profile of the sensor feeds, from summaries stored by day."""
    land = _land(spark, source)
    store = pipeline.ZoneStore.fresh(spark, "summaries")
    daily_summaries.add_readings(store, land.readings(), land.steps())
    return daily_summaries.weekly_profile(store)


def readings_by_person_and_day(spark: SparkSession, source: str) -> DataFrame:
    """Trusted readings laid out for filters on user or time: rows and ranges of every file."""
    land = _land(spark, source)
    store = pipeline.ZoneStore.fresh(spark, "layout")
    name = "readings_by_person_and_day"
    trusted = zones.accelerometer_trusted(land.readings(), zones.customer_trusted(land.customers()))
    write_snake(trusted, store.path(name), (store.database, name), "user", "timestamp")
    return file_ranges(store.table(name), "user", "timestamp").toDF("file", "rows", "first_user", "last_user", "first_time", "last_time")


def movement_cadence(spark: SparkSession, source: str) -> DataFrame:
    """How fast consenting users move to and fro, for every ten seconds."""
    land = _land(spark, source)
    return cadence.movement_cadence(land.readings(), land.customers())
