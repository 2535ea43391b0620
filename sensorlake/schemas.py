"""Declared schemas of the three landing feeds.

The column names, order and types are the declared contract of the landing
zone.  Every column is nullable and no table has a key.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Customer feed: names, types and column comments, in declared order.
CUSTOMER_COLUMNS = [
    ("customername", T.StringType(), "display name as delivered"),
    ("email", T.StringType(), "login; what accelerometer user refers to"),
    ("phone", T.StringType(), "phone number as free text"),
    ("birthday", T.StringType(), "birth date as text, never parsed"),
    ("serialnumber", T.StringType(), "step-trainer device serial number"),
    ("registrationdate", T.LongType(), "account creation instant, epoch ms"),
    ("lastupdatedate", T.LongType(), "instant this version was written, epoch ms"),
    ("sharewithresearchasofdate", T.LongType(), "research consent since, epoch ms; null means none"),
    ("sharewithpublicasofdate", T.LongType(), "public sharing consent since, epoch ms"),
    ("sharewithfriendsasofdate", T.LongType(), "friends sharing consent since, epoch ms"),
]

# Accelerometer feed.
ACCELEROMETER_COLUMNS = [
    ("user", T.StringType(), "email of the phone's owner"),
    ("timestamp", T.LongType(), "reading instant, epoch ms"),
    ("x", T.FloatType(), "acceleration along x, in g"),
    ("y", T.FloatType(), "acceleration along y, in g"),
    ("z", T.FloatType(), "acceleration along z, in g"),
]

# Step-trainer feed.
STEP_TRAINER_COLUMNS = [
    ("sensorreadingtime", T.LongType(), "reading instant, epoch ms"),
    ("serialnumber", T.StringType(), "device serial number"),
    ("distancefromobject", T.IntegerType(), "distance from object in cm"),
]


def _struct(columns) -> T.StructType:
    return T.StructType(
        [T.StructField(n, t, True, {"comment": c}) for n, t, c in columns]
    )


CUSTOMER = _struct(CUSTOMER_COLUMNS)
ACCELEROMETER = _struct(ACCELEROMETER_COLUMNS)
STEP_TRAINER = _struct(STEP_TRAINER_COLUMNS)

# Landing feed name -> (declared table name, schema, field used to join it).
FEEDS = {
    "customer": ("customer_landing", CUSTOMER, "email"),
    "accelerometer": ("accelerometer_landing", ACCELEROMETER, "user"),
    "step_trainer": ("step_trainer_landing", STEP_TRAINER, "serialnumber"),
}

CUSTOMER_FIELDS = [n for n, _, _ in CUSTOMER_COLUMNS]
ACCELEROMETER_FIELDS = [n for n, _, _ in ACCELEROMETER_COLUMNS]
STEP_TRAINER_FIELDS = [n for n, _, _ in STEP_TRAINER_COLUMNS]

# Columns of the training table, in order.
TRAINING_FIELDS = ["sensorreadingtime", "serialnumber", "distancefromobject", "user", "x", "y", "z"]


def ddl(schema: T.StructType) -> str:
    """Column list with comments, as used in CREATE TABLE."""
    parts = []
    for f in schema.fields:
        comment = f.metadata.get("comment", "").replace("'", "\\'")
        parts.append(f"`{f.name}` {f.dataType.simpleString()} COMMENT '{comment}'")
    return ", ".join(parts)
