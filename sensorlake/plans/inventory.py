"""What the lake holds about each customer, for data-access requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.relational import dealt
from sensorlake.plans import zones
from sensorlake.plans.training import device_rows, phone_rows
from sensorlake.sources.lines import parse_lines


def _count(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count("*").alias("rows")).withColumn("held_in", F.lit(name))


def _training_rows(phone: DataFrame, device: DataFrame, devices: DataFrame) -> DataFrame:
    """Training rows by customer, out of the rows per instant: those of the customer's
    phone, plus those of their devices, minus those of both.

    Rows are laid out by instant, which spreads hot users and devices.
    """
    s = dealt(device, "t").groupBy("t", "serialnumber").agg(F.sum("_copies").alias("s"))
    a = dealt(phone, "t").groupBy("t", F.col("user").alias("email")).agg(F.sum("_copies").alias("a"))
    by_phone = a.join(s.groupBy("t").agg(F.sum("s").alias("s")), "t").groupBy("email").agg(F.sum(F.col("a") * F.col("s")).alias("rows"))
    by_device = s.join(a.groupBy("t").agg(F.sum("a").alias("a")), "t").groupBy("serialnumber").agg(F.sum(F.col("a") * F.col("s")).alias("rows"))
    own = phone.withColumnRenamed("user", "email").join(devices.hint("shuffle_hash"), "email")
    both = dealt(own, "t", "serialnumber").join(dealt(s, "t", "serialnumber"), ["t", "serialnumber"]).groupBy("email").agg((-F.sum(F.col("_copies") * F.col("s"))).alias("rows"))
    parts = by_phone.union(by_device.join(devices, "serialnumber").select("email", "rows")).union(both)
    return parts.select("email", F.lit("machine_learning_curated").alias("held_in"), "rows")


def customer_inventory(
    customers: DataFrame, readings: DataFrame, steps: DataFrame, lines: DataFrame,
    phone_recordings: DataFrame, step_recordings: DataFrame,
) -> DataFrame:
    """(email, held_in, rows): rows about each customer in every table that has some.

    Customers are the emails of landed and delivered records; their devices are
    the serial numbers there.  A step reading is about every customer with its
    device.  Readings are counted by user or device before they meet customers, so no
    hot user or device is joined row by row, and training pairs are never built.
    """
    delivered = parse_lines(lines, keep_body=False).where(~F.col("malformed"))
    new_customers, new_readings, new_steps = (delivered.where(F.col("feed") == f) for f in ("customer", "accelerometer", "step_trainer"))
    records = customers.select("email", "serialnumber").union(new_customers.select("email", "serialnumber")).where("email IS NOT NULL")
    emails = records.select("email").distinct()
    devices = records.where("serialnumber IS NOT NULL").distinct()

    zone = zones.all_zones(customers, readings, steps)
    by_email = [
        _count(customers, "email", "customer_landing"), _count(readings, "user", "accelerometer_landing"),
        _count(new_customers, "email", "landing_lines"), _count(new_readings, "user", "landing_lines"),
        _count(phone_recordings, "user", "accelerometer_recordings"), _count(zone["customer_trusted"], "email", "customer_trusted"),
        _count(zone["accelerometer_trusted"], "user", "accelerometer_trusted"), _count(zone["customer_curated"], "email", "customer_curated"),
    ]
    by_device = [
        _count(steps, "serialnumber", "step_trainer_landing"), _count(new_steps, "serialnumber", "landing_lines"),
        _count(step_recordings, "serialnumber", "step_trainer_recordings"), _count(zone["step_trainer_trusted"], "serialnumber", "step_trainer_trusted"),
    ]
    own = reduce(DataFrame.union, by_email).withColumnRenamed("key", "email").join(emails, "email", "left_semi")
    through_devices = reduce(DataFrame.union, by_device).withColumnRenamed("key", "serialnumber").join(devices, "serialnumber")
    training = _training_rows(phone_rows(customers, readings), device_rows(steps, zone["customer_curated"]), devices)
    parts = [x.select("email", "held_in", "rows") for x in (own, through_devices, training)]
    return reduce(DataFrame.union, parts).groupBy("email", "held_in").agg(F.sum("rows").alias("rows")).where("rows > 0")
