"""The training table's variants, sizes and models.

The training table pairs step and phone readings by instant alone, so its
size is the sum over instants of (step rows x phone rows).  Sizes, skew and
own-versus-cross splits are computed from per-instant counts, never by
building the pairs; variants that need the pairs join on narrower keys
(instant and owner) so hot instants do not fan out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import utc_day
from sensorlake.operators.asof import band_join
from sensorlake.operators.kmeans import kmeans
from sensorlake.operators.regression import least_squares
from sensorlake.operators.relational import dealt, with_copies
from sensorlake.operators.sampling import draw_places, members_at
from sensorlake.plans import devices, zones
from sensorlake.runtime import written


def _owners(curated: DataFrame) -> DataFrame:
    """Distinct (serialnumber, owner email) pairs of curated records."""
    return (
        curated.where(F.col("serialnumber").isNotNull() & F.col("email").isNotNull())
        .select(F.col("serialnumber").alias("_os"), F.col("email").alias("_owner"))
        .distinct()
    )


def own_device_pairs(trusted_steps: DataFrame, trusted_readings: DataFrame, curated: DataFrame) -> DataFrame:
    """Training pairs whose phone reading belongs to an owner of the step
    device: joined on (instant, owner) so each pair appears exactly as often
    as in the training table."""
    owners = _owners(curated)
    s = trusted_steps.join(owners, F.col("serialnumber") == F.col("_os")).drop("_os")
    a = trusted_readings.select(
        F.col("timestamp").alias("_t"), F.col("user").alias("_u"),
        F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("z").alias("_z"),
    )
    joined = s.join(a, (F.col("sensorreadingtime") == F.col("_t")) & (F.col("_owner") == F.col("_u")))
    return joined.select(
        "sensorreadingtime", "serialnumber", "distancefromobject",
        F.col("_u").alias("user"), F.col("_x").alias("x"), F.col("_y").alias("y"), F.col("_z").alias("z"),
    )


def machine_learning_own_device(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    z = zones.all_zones(customers, readings, steps)
    return own_device_pairs(z["step_trainer_trusted"], z["accelerometer_trusted"], z["customer_curated"])


def phone_rows(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """(user, t, _copies): trusted phone readings with an instant, not repeated."""
    timed = readings.select("user", F.col("timestamp").alias("t")).where("t IS NOT NULL")
    return with_copies(timed, zones.customer_trusted(customers), "user", "email")


def device_rows(steps: DataFrame, curated: DataFrame) -> DataFrame:
    """(serialnumber, t, _copies): trusted step readings with an instant, not repeated."""
    timed = steps.select("serialnumber", F.col("sensorreadingtime").alias("t")).where("t IS NOT NULL")
    return with_copies(timed, curated, "serialnumber", "serialnumber")


def _rows_at(rows: DataFrame, alias: str) -> DataFrame:
    """Per instant `t`, how many rows there are."""
    return dealt(rows.select("t", "_copies"), "t").groupBy("t").agg(F.sum("_copies").alias(alias))


def _pair_counts(phone: DataFrame, device: DataFrame, owners: DataFrame) -> DataFrame:
    """Per device and instant: training pairs, and those with a phone reading of an owner.

    Everything is laid out by instant, so neither a hot device nor a hot user meets in one task.
    """
    none = F.lit(0).cast("long")
    own = phone.join(owners.hint("shuffle_hash"), F.col("user") == F.col("_owner"))
    rows = device.select("t", "serialnumber", F.col("_copies").alias("s_rows"), none.alias("own_rows")).union(own.select("t", "_os", none, "_copies"))
    per_device = dealt(rows, "t").groupBy("t", "serialnumber").agg(F.sum("s_rows").alias("s_rows"), F.sum("own_rows").alias("own_rows")).where("s_rows > 0")
    return per_device.join(_rows_at(phone, "a_rows"), "t").select(
        "t", "serialnumber", (F.col("s_rows") * F.col("a_rows")).alias("pairs"), (F.col("s_rows") * F.col("own_rows")).alias("own_pairs")
    )


def cross_person_pairs(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Per device: training pairs, pairs with a non-owner's phone reading,
    and how many distinct non-owners those are."""
    curated = zones.customer_curated(zones.customer_trusted(customers), readings)
    phone, device, owners = phone_rows(customers, readings), device_rows(steps, curated), _owners(curated)
    pairs = _pair_counts(phone, device, owners).groupBy("serialnumber").agg(F.sum("pairs").alias("pairs"), F.sum("own_pairs").alias("own_pairs"))
    users_at = dealt(phone.select("t", F.col("user").alias("_u")), "t").distinct()
    serial_user = dealt(device.select("t", "serialnumber"), "t").distinct().join(users_at, "t").select("serialnumber", "_u").distinct()
    foreign = (
        serial_user.join(
            owners, (F.col("serialnumber") == F.col("_os")) & (F.col("_u") == F.col("_owner")), "left_anti"
        )
        .groupBy("serialnumber")
        .agg(F.count(F.lit(1)).alias("foreign_users"))
    )
    return pairs.join(foreign, "serialnumber", "left").select(
        "serialnumber",
        F.col("pairs").cast("bigint").alias("pairs"),
        (F.col("pairs") - F.col("own_pairs")).cast("bigint").alias("cross_pairs"),
        F.coalesce("foreign_users", F.lit(0)).cast("bigint").alias("foreign_users"),
    )


def pair_skew_instants(customers: DataFrame, readings: DataFrame, steps: DataFrame, n: int = 20) -> DataFrame:
    """The `n` instants producing the most training pairs."""
    curated = zones.customer_curated(zones.customer_trusted(customers), readings)
    s = _rows_at(device_rows(steps, curated), "step_rows")
    a = _rows_at(phone_rows(customers, readings), "accel_rows")
    per = s.join(a, "t").withColumnRenamed("t", "instant").withColumn("pairs", F.col("step_rows") * F.col("accel_rows"))
    order = [F.col("pairs").desc(), F.col("instant").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "instant", "step_rows", "accel_rows", "pairs"
    )


def training_size(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Training pairs per UTC day, and those pairing a device with its owner."""
    curated = zones.customer_curated(zones.customer_trusted(customers), readings)
    counts = _pair_counts(phone_rows(customers, readings), device_rows(steps, curated), _owners(curated))
    return counts.groupBy(utc_day(F.col("t")).alias("day")).agg(F.sum("pairs").cast("bigint").alias("pairs"), F.sum("own_pairs").cast("bigint").alias("own_pairs"))


def nearest_accel_asof(customers: DataFrame, readings: DataFrame, steps: DataFrame, window: int = 1000) -> DataFrame:
    """Each trusted step row with its owners' latest phone reading at or up
    to `window` ms before it (ties: least user, then x, y, z)."""
    z = zones.all_zones(customers, readings, steps)
    st, cc = z["step_trainer_trusted"], z["customer_curated"]
    keys = st.select("sensorreadingtime", "serialnumber").where(F.col("sensorreadingtime").isNotNull()).distinct()
    owners = _owners(cc)
    keyed = keys.join(owners, F.col("serialnumber") == F.col("_os")).drop("_os")
    # Owners are curated, hence trusted, so every reading of an owner is a
    # trusted reading; the minimum below ignores repeats, so the landing
    # readings serve directly, without the multiplying trusted join.
    cand = readings.select(F.col("user").alias("_u"), F.col("timestamp").alias("_t"), "x", "y", "z")
    pairs = band_join(keyed, cand, "_owner", "_u", "sensorreadingtime", "_t", before=window, after=0)
    best = pairs.groupBy(F.col("sensorreadingtime").alias("_k_t"), F.col("serialnumber").alias("_k_s")).agg(
        F.min(F.struct((-F.col("_t")).alias("nt"), F.col("_u").alias("user"), "x", "y", "z")).alias("b")
    )
    out = st.join(
        best, (F.col("sensorreadingtime") == F.col("_k_t")) & (F.col("serialnumber") == F.col("_k_s")), "left"
    )
    return out.select(
        "sensorreadingtime", "serialnumber", "distancefromobject",
        F.col("b.user").alias("user"), (-F.col("b.nt")).alias("timestamp"),
        F.col("b.x").alias("x"), F.col("b.y").alias("y"), F.col("b.z").alias("z"),
    )


def accel_within_tolerance(customers: DataFrame, readings: DataFrame, steps: DataFrame, tolerance: int = 100) -> DataFrame:
    """Distinct trusted step rows paired with distinct trusted phone rows of
    the device's owners within `tolerance` ms either side."""
    # Devices with an owner are those of curated records, so their distinct landing rows
    # are the distinct trusted ones.
    owners = _owners(zones.customer_curated(zones.customer_trusted(customers), readings))
    distinct_steps = dealt(steps.select(*schemas.STEP_TRAINER_FIELDS), "serialnumber", "sensorreadingtime").distinct()
    keyed = distinct_steps.join(owners.hint("shuffle_hash"), F.col("serialnumber") == F.col("_os")).drop("_os")
    # Readings of an owner are trusted readings (owners are curated, hence
    # trusted), so distinct landing readings are the distinct trusted rows.
    a = dealt(readings.select(F.col("user").alias("_u"), F.col("timestamp").alias("_t"), "x", "y", "z"), "_u", "_t").distinct()
    pairs = band_join(keyed, a, "_owner", "_u", "sensorreadingtime", "_t", before=tolerance, after=tolerance)
    return pairs.select(
        "sensorreadingtime", "serialnumber", "distancefromobject",
        F.col("_u").alias("user"), F.col("_t").alias("timestamp"), "x", "y", "z",
        (F.col("_t") - F.col("sensorreadingtime")).alias("offset_ms"),
    )


def split_by_household(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Own-device training pairs with the part of the data they belong to.

    A hash of the household's name decides: three quarters of households are
    'train', an eighth each 'validation' and 'test'.  People who share a device
    are one household, so no person and no device is in two parts, and new
    customers move nobody.
    """
    digit = F.substring(F.sha2("label", 256), 1, 1)
    split = F.when(digit <= "b", "train").when(digit <= "d", "validation").otherwise("test")
    parts = written(devices.households(customers).select(F.col("email").alias("_email"), split.alias("split")), "household-splits")
    pairs = machine_learning_own_device(customers, readings, steps)
    return pairs.join(parts, F.col("user") == F.col("_email")).drop("_email")


def clock_offsets(customers: DataFrame, readings: DataFrame, steps: DataFrame, most: int = 1000) -> DataFrame:
    """Per device, the most frequent difference between its instants and those
    of its curated owners' phones, up to `most` ms either way.

    Each pair of distinct instants counts once.  Ties go to the difference
    nearest 0, then to the negative one.  A device whose clock is right has
    offset 0; another's readings are lost to the exact-time join.
    """
    curated = zones.customer_curated(zones.customer_trusted(customers), readings)
    instants = steps.select("serialnumber", "sensorreadingtime").dropna().distinct()
    keyed = instants.join(_owners(curated), F.col("serialnumber") == F.col("_os")).drop("_os")
    phone = readings.select(F.col("user").alias("_u"), F.col("timestamp").alias("_t")).dropna().distinct()
    pairs = band_join(keyed, phone, "_owner", "_u", "sensorreadingtime", "_t", before=most, after=most)
    counts = pairs.groupBy("serialnumber", (F.col("_t") - F.col("sensorreadingtime")).alias("d")).agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", (-F.abs("d")).alias("near"), (-F.col("d")).alias("minus")))
    return counts.groupBy("serialnumber").agg(best.alias("b"), F.sum(F.when(F.col("d") == 0, F.col("n")).otherwise(0)).alias("pairs_at_zero")).select(
        "serialnumber", (-F.col("b.minus")).alias("offset_ms"), F.col("b.n").alias("pairs_at_offset"), "pairs_at_zero"
    )


# Start centres of the four motion states, in cluster order.
MOTION_START = [(0.0, 0.0, -1.0), (1.0, 0.0, -1.0), (-1.0, 0.0, -1.0), (0.0, 0.5, -0.7)]


def motion_kmeans(spark: SparkSession, customers: DataFrame, readings: DataFrame, rounds: int = 30) -> DataFrame:
    """Four motion clusters of trusted readings' axes."""
    trusted = zones.customer_trusted(customers)
    at = zones.accelerometer_trusted(readings, trusted)
    pts = at.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    result = kmeans(pts, ["x", "y", "z"], MOTION_START, rounds)
    rows = [(i, c[0], c[1], c[2], n) for i, c, n in result]
    return spark.createDataFrame(rows, "cluster int, cx double, cy double, cz double, points bigint")


def distance_regression(spark: SparkSession, customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Least-squares fit of distance on the paired phone axes over own-device
    training rows; one row per term plus r2."""
    pairs = machine_learning_own_device(customers, readings, steps)
    rows = pairs.where(
        (F.col("distancefromobject") >= 0) & F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    )
    fit = least_squares(rows, "distancefromobject", ["x", "y", "z"])
    n = fit["rows"]
    coef = fit["coefficients"]
    out = [("intercept", fit["intercept"], n), ("x", coef[0], n), ("y", coef[1], n), ("z", coef[2], n), ("r2", fit["r2"], n)]
    return spark.createDataFrame(out, "term string, coefficient double, rows bigint")


def sample_pairs(customers: DataFrame, readings: DataFrame, steps: DataFrame, n: int = 10_000, seed: int = 1) -> DataFrame:
    """`n` rows of the training table, drawn uniformly without replacement, without building it.

    An instant has as many pairs as the product of its step and phone rows.  Places are drawn
    among all pairs, each is traced to an instant, and there to one row of either feed.  The same
    seed on the same tables draws the same rows.  With no more than `n` pairs, all are returned.
    """
    trusted = zones.customer_trusted(customers)
    curated = written(zones.customer_curated(trusted, readings), "curated")

    def counted(rows: DataFrame, owners: DataFrame, key: str, owner_key: str, instant: str) -> DataFrame:
        rows = with_copies(rows.where(F.col(instant).isNotNull()), owners, key, owner_key)
        columns = [c for c in rows.columns if c not in (instant, "_copies")]
        return dealt(rows.withColumnRenamed(instant, "t"), "t").groupBy("t", *columns).agg(F.sum("_copies").alias("copies"))

    phone = counted(readings.select(*schemas.ACCELEROMETER_FIELDS), trusted, "user", "email", "timestamp")
    device = counted(steps.select(*schemas.STEP_TRAINER_FIELDS), curated, "serialnumber", "serialnumber", "sensorreadingtime")
    per_instant = device.groupBy("t").agg(F.sum("copies").alias("device_rows")).join(phone.groupBy("t").agg(F.sum("copies").alias("phone_rows")), "t")
    instants = written(per_instant.select(F.lit(0).alias("table"), "t", "phone_rows", (F.col("device_rows") * F.col("phone_rows")).alias("pairs")), "pairs-per-instant")

    total = instants.agg(F.sum("pairs")).first()[0] or 0
    places = customers.sparkSession.createDataFrame([(0, p, p) for p in draw_places(total, n, seed)], "table int, _place long, member long")
    picked = written(members_at(instants, ["table"], "pairs", places), "picked-instants")

    def rows_at(rows: DataFrame, place: Column) -> DataFrame:
        needed = rows.join(picked.select("t").distinct(), "t", "left_semi")
        return members_at(needed, ["t"], "copies", picked.select("t", "member", place.cast("long").alias("_place"))).drop("copies", "_rest")

    chosen = rows_at(device, F.expr("_rest div phone_rows")).join(rows_at(phone, F.col("_rest") % F.col("phone_rows")).drop("t"), "member")
    return chosen.withColumnRenamed("t", "sensorreadingtime").select(*schemas.TRAINING_FIELDS)
