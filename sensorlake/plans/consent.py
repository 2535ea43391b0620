"""Customer versions and research consent over time.

Customer records arrive in versions: one email can be delivered several
times with later update dates, granting or withdrawing consent.  These
queries pick current versions, build consent validity intervals, attach the
consent state to readings as of their instant, and measure consent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import utc_day
from sensorlake.operators.relational import key_counts
from sensorlake.plans import zones

CONSENT = "sharewithresearchasofdate"


def latest_version(customers: DataFrame) -> DataFrame:
    """One current record per email: greatest lastupdatedate (null lowest);
    ties prefer a research-consent date, then the greatest registration
    date.  A grouped maximum over an ordering struct: no sort of all rows,
    and map-side pre-aggregation."""
    c = customers.where(customers["email"].isNotNull())
    rest = [f for f in schemas.CUSTOMER_FIELDS if f not in ("email",)]
    order = F.struct(
        F.col("lastupdatedate"),
        F.col(CONSENT).isNotNull().alias("_consent"),
        F.col("registrationdate"),
        *[F.col(f).alias(f"_{f}") for f in rest],
    )
    best = c.groupBy("email").agg(F.max(F.struct(order.alias("o"), F.struct(*rest).alias("r"))).alias("b"))
    return best.select(*[F.col("email") if f == "email" else F.col(f"b.r.{f}").alias(f) for f in schemas.CUSTOMER_FIELDS])


def consent_history(customers: DataFrame) -> DataFrame:
    """Validity intervals per email and distinct update instant: consenting
    when any row at that instant has a research date; research_from is the
    least such date."""
    c = customers.where(customers["email"].isNotNull() & customers["lastupdatedate"].isNotNull())
    per_version = c.groupBy("email", F.col("lastupdatedate").alias("valid_from")).agg(
        F.coalesce(F.max(F.col(CONSENT).isNotNull()), F.lit(False)).alias("consenting"),
        F.min(CONSENT).alias("research_from"),
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("email").orderBy("valid_from"))
    return per_version.select("email", "valid_from", nxt.alias("valid_to"), "consenting", "research_from")


def readings_with_consent_as_of(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Each reading of a known email with the consent interval in force at
    its instant (version_from null and not consenting before the first).

    One equi-join on email with a range filter: each reading meets only the
    few versions of its own email.  An interval without a start covers the
    time before the first version, so every reading falls into exactly one.
    """
    history = consent_history(customers)
    versions = history.select(
        F.col("email").alias("_e"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), F.col("consenting").alias("_c")
    )
    earlier = history.groupBy("email", F.xxhash64("email").alias("_spread")).agg(F.min("valid_from").alias("_first")).select(
        F.col("email").alias("_e"), F.lit(None).cast("bigint").alias("_from"), F.col("_first").alias("_to"), F.lit(False).alias("_c")
    )
    cond = (
        (F.col("user") == F.col("_e"))
        & (F.col("_from").isNull() | (F.col("_from") <= F.col("timestamp")))
        & (F.col("_to").isNull() | (F.col("timestamp") < F.col("_to")))
    )
    joined = readings.where(readings["timestamp"].isNotNull()).join(versions.union(earlier).hint("shuffle_hash"), cond)
    return joined.select(
        "user", "timestamp", "x", "y", "z", F.col("_from").alias("version_from"), F.col("_c").alias("consenting")
    )


def withdrawn_customers(customers: DataFrame) -> DataFrame:
    """Emails whose latest version has no research date although another of
    their rows has one; withdrawn_at is the latest version's update date."""
    latest = latest_version(customers)
    ever = (
        customers.where(customers["email"].isNotNull() & customers[CONSENT].isNotNull())
        .select(F.col("email").alias("_e"))
        .distinct()
    )
    return (
        latest.where(F.col(CONSENT).isNull())
        .join(ever, F.col("email") == F.col("_e"), "left_semi")
        .select("email", F.col("lastupdatedate").alias("withdrawn_at"))
    )


def withdrawal_purge_report(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Per withdrawn email: trusted accelerometer rows and trusted step rows
    (of the serials of its curated records) that a purge must delete.

    A landing row is trusted once per matching record, so the rows of a key are
    its landing rows times its records.  Only counts by key are shuffled."""

    def trusted_rows(rows: DataFrame, key: str, records: DataFrame, record_key: str) -> DataFrame:
        matches = key_counts(records, record_key).select("_key", F.col("_copies").alias("_records"))
        return key_counts(rows, key).join(matches, "_key").select("_key", (F.col("_copies") * F.col("_records")).alias("_copies"))

    trusted = zones.customer_trusted(customers)
    curated = zones.customer_curated(trusted, readings)
    withdrawn = withdrawn_customers(customers)
    accel = trusted_rows(readings, "user", trusted, "email").toDF("email", "accelerometer_rows")
    w_serials = (
        curated.join(withdrawn.select("email"), "email", "left_semi")
        .where(F.col("serialnumber").isNotNull())
        .select("email", "serialnumber")
        .distinct()
    )
    step_counts = trusted_rows(steps, "serialnumber", curated, "serialnumber")
    steps_per_email = (
        w_serials.join(step_counts, F.col("serialnumber") == F.col("_key"))
        .groupBy("email")
        .agg(F.sum("_copies").alias("step_rows"))
    )
    return (
        withdrawn.join(accel, "email", "left")
        .join(steps_per_email, "email", "left")
        .select(
            "email",
            "withdrawn_at",
            F.coalesce("accelerometer_rows", F.lit(0)).cast("bigint").alias("accelerometer_rows"),
            F.coalesce("step_rows", F.lit(0)).cast("bigint").alias("step_rows"),
        )
    )


def accelerometer_after_consent(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Trusted readings restricted to those at or after the matching
    record's research-consent date (once per matching record)."""
    rec = (
        customers.where(customers["email"].isNotNull() & customers[CONSENT].isNotNull())
        .groupBy(F.col("email").alias("_e"), F.col(CONSENT).alias("_from"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    r = readings.where(readings["timestamp"].isNotNull())
    joined = r.join(rec.hint("shuffle_hash"), (F.col("user") == F.col("_e")) & (F.col("timestamp") >= F.col("_from")), "inner")
    return joined.withColumn("_k", F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int")))).select(
        *[F.col(c) for c in schemas.ACCELEROMETER_FIELDS]
    )


def readings_before_consent(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Per consenting email with readings: readings, those taken before the
    earliest research-consent date, and that date.  The second grouping key
    lets Spark split a hot user's readings in the join."""
    consent = (
        customers.where(customers["email"].isNotNull() & customers[CONSENT].isNotNull())
        .groupBy("email", F.xxhash64("email").alias("_spread"))
        .agg(F.min(CONSENT).alias("consent_from"))
    )
    joined = readings.join(consent, F.col("user") == F.col("email"), "inner")
    return joined.groupBy("email", "consent_from").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("timestamp") < F.col("consent_from"), 1)).alias("before_consent"),
    ).select("email", "consent_from", "readings", "before_consent")


def consent_rate_by_registration_month(customers: DataFrame) -> DataFrame:
    """Share of customers (distinct emails) with research consent, by the
    UTC month of their earliest registration."""
    per_email = (
        customers.where(customers["email"].isNotNull())
        .groupBy("email")
        .agg(
            F.min("registrationdate").alias("reg"),
            F.max(F.col(CONSENT).isNotNull()).alias("consenting"),
        )
        .where(F.col("reg").isNotNull())
    )
    month = F.date_format(utc_day(F.col("reg")), "yyyy-MM")
    return (
        per_email.groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("consenting"), 1)).alias("consenting"),
        )
        .withColumn("rate", (F.col("consenting") / F.col("customers")).cast("double"))
    )


def version_conflicts(customers: DataFrame) -> DataFrame:
    """Emails delivered in several differing versions."""
    versions = customers.where(customers["email"].isNotNull()).select(*schemas.CUSTOMER_FIELDS).distinct()
    consenting = F.count(F.when(F.col(CONSENT).isNotNull(), 1))
    return (
        versions.groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            consenting.alias("consenting_versions"),
            F.min("lastupdatedate").alias("first_update"),
            F.max("lastupdatedate").alias("last_update"),
        )
        .where(F.col("versions") >= 2)
        .withColumn(
            "consent_changed",
            (F.col("consenting_versions") > 0) & (F.col("consenting_versions") < F.col("versions")),
        )
    )


def consent_funnel(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Distinct customers (emails) at each stage from registration to the
    training table.  The training stage is found with semi-joins on instants
    rather than by building the training pairs."""
    z = {name: frames[0] for name, frames in zones.counted_zones(customers, readings, steps).items()}
    emails = customers.where(customers["email"].isNotNull())
    curated, device = z["customer_curated"], z["step_trainer_trusted"]
    with_device = curated.join(device.select(F.col("serialnumber").alias("_s")).distinct(), F.col("serialnumber") == F.col("_s"), "left_semi")
    instants = device.select(F.col("sensorreadingtime").alias("_t")).distinct()
    users = z["accelerometer_trusted"].join(instants, F.col("timestamp") == F.col("_t"), "left_semi").select(F.col("user").alias("_u")).distinct()
    training = curated.join(users, F.col("email") == F.col("_u"), "left_semi")

    def stage(order: int, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count_distinct("email").alias("customers")).select(
            F.lit(order).alias("stage_order"), F.lit(name).alias("stage"), "customers"
        )

    parts = [
        stage(1, "registered", emails),
        stage(2, "research_consent", emails.where(F.col(CONSENT).isNotNull())),
        stage(3, "curated", curated),
        stage(4, "device_readings", with_device),
        stage(5, "training", training),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def readings_rollup_day_consent(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Readings per UTC day by the user's consent status ('consenting',
    'registered', 'unknown'), with day subtotals (status null) and a grand
    total (both null).  Readings are counted by user and day before the join."""
    status_of = (
        customers.where(customers["email"].isNotNull())
        .groupBy(F.col("email").alias("_e"))
        .agg(F.max(F.col(CONSENT).isNotNull()).alias("_consenting"))
    )
    per_user = (
        readings.where(readings["timestamp"].isNotNull())
        .groupBy("user", utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = per_user.join(status_of, F.col("user") == F.col("_e"), "left")
    status = (
        F.when(F.col("_consenting"), "consenting")
        .when(F.col("_e").isNotNull(), "registered")
        .otherwise("unknown")
    )
    return (
        joined.select("day", status.alias("status"), "_n")
        .rollup("day", "status")
        .agg(F.sum("_n").alias("readings"))
    )


def curated_pseudonymized(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Curated customers without personal data, keyed by SHA-256 of the email."""
    from sensorlake.functions import sha256_hex

    trusted = zones.customer_trusted(customers)
    curated = zones.customer_curated(trusted, readings)
    keep = [f for f in schemas.CUSTOMER_FIELDS if f not in ("customername", "email", "phone", "birthday")]
    return curated.select(sha256_hex(F.col("email")).alias("customer_key"), *keep).distinct()
