"""Reports over step-trainer devices, serial numbers and identity matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import norm_text, utc_day
from sensorlake.operators.components import component_labels
from sensorlake.operators.relational import key_counts
from sensorlake.operators.sessions import gap_sessions
from sensorlake.plans import zones

CONSENT = "sharewithresearchasofdate"


def _valid_distance() -> F.Column:
    return F.col("distancefromobject").isNotNull() & (F.col("distancefromobject") >= 0)


def shared_serial_numbers(customers: DataFrame, steps: DataFrame) -> DataFrame:
    """Serials held by several distinct emails, with consenting emails and
    the device's step readings."""
    c = customers.where(customers["email"].isNotNull() & customers["serialnumber"].isNotNull())
    owners = (
        c.groupBy("serialnumber")
        .agg(
            F.count_distinct("email").alias("emails"),
            F.count_distinct(F.when(F.col(CONSENT).isNotNull(), F.col("email"))).alias("consenting_emails"),
        )
        .where(F.col("emails") >= 2)
    )
    counts = key_counts(steps, "serialnumber")
    return owners.join(counts, F.col("serialnumber") == F.col("_key"), "left").select(
        "serialnumber", "emails", "consenting_emails",
        F.coalesce("_copies", F.lit(0)).cast("bigint").alias("step_readings"),
    )


def _orphans(values: DataFrame, col: str, time: str, known: DataFrame, known_col: str,
             first: str, last: str) -> DataFrame:
    v = values.where(values[col].isNotNull())
    stats = v.groupBy(col).agg(
        F.count(F.lit(1)).alias("readings"), F.min(time).alias(first), F.max(time).alias(last)
    )
    exact = known.select(F.col(known_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = stats.join(exact, F.col(col) == F.col("_k"), "left_anti")
    near = known.select(norm_text(F.col(known_col)).alias("_n")).where(F.col("_n").isNotNull()).distinct()
    return orphans.join(near, norm_text(F.col(col)) == F.col("_n"), "left").select(
        col, "readings", first, last, F.col("_n").isNotNull().alias("near_match")
    )


def orphan_step_serials(steps: DataFrame, customers: DataFrame) -> DataFrame:
    """Step serials of no customer record; near_match ignoring case and blanks."""
    return _orphans(steps, "serialnumber", "sensorreadingtime", customers, "serialnumber", "first_time", "last_time")


def orphan_accelerometer_users(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Accelerometer users matching no email exactly; near_match after
    trimming and lower-casing."""
    return _orphans(readings, "user", "timestamp", customers, "email", "first_ts", "last_ts")


def email_variant_collisions(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Normalised emails spelled in several ways across customers and readings."""
    cust = customers.where(customers["email"].isNotNull()).groupBy(F.col("email").alias("spelling")).agg(
        F.count(F.lit(1)).alias("c_rows")
    )
    reads = readings.where(readings["user"].isNotNull()).groupBy(F.col("user").alias("spelling")).agg(
        F.count(F.lit(1)).alias("r_rows")
    )
    spellings = cust.join(reads, "spelling", "full_outer").withColumn("norm", norm_text(F.col("spelling")))
    return (
        spellings.groupBy("norm")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.coalesce(F.sum("c_rows"), F.lit(0)).cast("bigint").alias("customer_rows"),
            F.coalesce(F.sum("r_rows"), F.lit(0)).cast("bigint").alias("readings"),
        )
        .where(F.col("spellings") >= 2)
    )


def households(customers: DataFrame) -> DataFrame:
    """(email, label): every email with the least email that shared serial
    numbers link it to, transitively."""
    c = customers.where(customers["email"].isNotNull())
    return component_labels(c.select("email"), c.select("email", "serialnumber"), "email", "serialnumber")


def household_components(customers: DataFrame) -> DataFrame:
    """Emails grouped into households through shared serial numbers,
    transitively; the household is named by its least email."""
    links = customers.select("email", "serialnumber").where("email IS NOT NULL AND serialnumber IS NOT NULL")
    labels = households(customers)
    members = labels.groupBy(F.col("label").alias("_h")).agg(F.count(F.lit(1)).alias("members"))
    serials = (
        links.join(labels, "email")
        .groupBy(F.col("label").alias("_h"))
        .agg(F.count_distinct("serialnumber").alias("serials"))
    )
    return (
        labels.join(members, labels["label"] == members["_h"])
        .drop("_h")
        .join(serials, F.col("label") == serials["_h"], "left")
        .select(
            "email",
            F.col("label").alias("household"),
            "members",
            F.coalesce("serials", F.lit(0)).cast("bigint").alias("serials"),
        )
    )


def consenting_without_phone_data(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Consenting customers with a device but no phone readings, whose step
    readings the trusted zone therefore drops."""
    rows = customers.where(
        customers["email"].isNotNull() & customers[CONSENT].isNotNull() & customers["serialnumber"].isNotNull()
    ).select("email", "serialnumber").distinct()
    users = readings.select(F.col("user").alias("_u")).where(F.col("_u").isNotNull()).distinct()
    no_phone = rows.join(users, F.col("email") == F.col("_u"), "left_anti")
    counts = key_counts(steps, "serialnumber")
    with_steps = no_phone.join(counts, F.col("serialnumber") == F.col("_key"), "left")
    return (
        with_steps.groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("serials"),
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("step_readings"),
            F.max(F.col("_copies").isNotNull()).alias("_seen"),
        )
        .where(F.col("_seen"))
        .drop("_seen")
    )


def daily_active_devices(steps: DataFrame, readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct devices and users per UTC day, overall and in the trusted
    zones.  Distinct counts only need existence, so the trusted sets are
    looked up once per day and device or user, not once per reading."""
    trusted = zones.customer_trusted(customers)
    curated = zones.customer_curated(trusted, readings)
    s = steps.where(steps["sensorreadingtime"].isNotNull()).select(
        utc_day(F.col("sensorreadingtime")).alias("day"), "serialnumber"
    ).distinct()
    cur_serials = curated.select(F.col("serialnumber").alias("_s")).where(F.col("_s").isNotNull()).distinct()
    s_flag = s.join(cur_serials, F.col("serialnumber") == F.col("_s"), "left").select(
        "day", "serialnumber", F.col("_s").alias("trusted_serial")
    )
    dev = s_flag.groupBy("day").agg(
        F.count_distinct("serialnumber").alias("devices"),
        F.count_distinct("trusted_serial").alias("trusted_devices"),
    )
    r = readings.where(readings["timestamp"].isNotNull()).select(utc_day(F.col("timestamp")).alias("day"), "user").distinct()
    trusted_emails = trusted.select(F.col("email").alias("_e")).where(F.col("_e").isNotNull()).distinct()
    r_flag = r.join(trusted_emails, F.col("user") == F.col("_e"), "left").select(
        "day", "user", F.col("_e").alias("trusted_user")
    )
    usr = r_flag.groupBy("day").agg(
        F.count_distinct("user").alias("users"),
        F.count_distinct("trusted_user").alias("trusted_users"),
    )
    out = dev.join(usr, "day", "full_outer")
    return out.select(
        "day",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("devices", "trusted_devices", "users", "trusted_users")],
    )


def step_distance_daily(steps: DataFrame) -> DataFrame:
    """Per device and UTC day: readings, valid readings and distance stats."""
    s = steps.where(steps["serialnumber"].isNotNull() & steps["sensorreadingtime"].isNotNull())
    valid_d = F.when(_valid_distance(), F.col("distancefromobject"))
    return s.groupBy("serialnumber", utc_day(F.col("sensorreadingtime")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(valid_d).alias("valid"),
        F.min(valid_d).alias("min_distance"),
        F.max(valid_d).alias("max_distance"),
        F.avg(valid_d.cast("double")).alias("mean_distance"),
    )


def distance_outliers(steps: DataFrame, z: float = 3.0) -> DataFrame:
    """Valid readings more than `z` population standard deviations from
    their device's mean distance.  The second grouping key lets Spark split a
    hot device's readings in the join."""
    s = steps.where(steps["serialnumber"].isNotNull() & _valid_distance())
    stats = s.groupBy(F.col("serialnumber").alias("_s"), F.xxhash64("serialnumber").alias("_spread")).agg(
        F.avg(F.col("distancefromobject").cast("double")).alias("_m"),
        F.stddev_pop(F.col("distancefromobject").cast("double")).alias("_sd"),
    ).where(F.col("_sd") > 0)
    joined = s.join(stats, F.col("serialnumber") == F.col("_s"))
    dev = F.col("distancefromobject").cast("double") - F.col("_m")
    return joined.where(F.abs(dev) > F.lit(z) * F.col("_sd")).select(
        "sensorreadingtime", "serialnumber", "distancefromobject", (dev / F.col("_sd")).alias("z_score")
    )


def trainer_sessions(steps: DataFrame, gap: int = 30_000) -> DataFrame:
    """Use sessions of each device separated by more than `gap` ms."""
    valid_d = F.when(_valid_distance(), F.col("distancefromobject").cast("double"))
    s = gap_sessions(
        steps.select("serialnumber", "sensorreadingtime", "distancefromobject"),
        "serialnumber", "sensorreadingtime", gap,
        sums={"_dist": valid_d, "_valid": F.when(_valid_distance(), F.lit(1))},
    )
    return s.select(
        "serialnumber", "session_start", "session_end", "readings",
        (F.col("_dist") / F.col("_valid")).alias("mean_distance"),
    )


def distance_quantiles(steps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of valid distance per device,
    from per-device quantile sketches (relative rank error 1/accuracy)."""
    s = steps.where(steps["serialnumber"].isNotNull() & _valid_distance())
    q = F.percentile_approx("distancefromobject", [0.5, 0.95], accuracy)
    return s.groupBy("serialnumber").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "serialnumber", "readings",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"),
    )


def approx_distinct_per_day(readings: DataFrame, steps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and devices per UTC day."""
    u = (
        readings.where(readings["timestamp"].isNotNull())
        .groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(F.approx_count_distinct("user", rsd).alias("users_est"))
    )
    d = (
        steps.where(steps["sensorreadingtime"].isNotNull())
        .groupBy(utc_day(F.col("sensorreadingtime")).alias("day"))
        .agg(F.approx_count_distinct("serialnumber", rsd).alias("devices_est"))
    )
    return u.join(d, "day", "full_outer").select(
        "day",
        F.coalesce("users_est", F.lit(0)).cast("bigint").alias("users_est"),
        F.coalesce("devices_est", F.lit(0)).cast("bigint").alias("devices_est"),
    )
