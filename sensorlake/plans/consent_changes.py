"""Zones that follow delivered customer records without being rebuilt.

A withdrawal of consent removes rows from all five zones, and a new record
adds some.  Here every zone is a log of signed rows: `change` says how many
copies of a row came (above 0) or went (below 0).  What a zone holds is the sum
of its log, and a catalog view under the zone's name shows it.

Each delivery is worked out from the customers it names.  Filters and joins are
linear: the change of a join is the join of the changes with the rest.  Only
"current record" and "distinct" are not, so for the customers concerned they
are evaluated before and after.

A delivery's changes are one partition of each log.  They count once the list of
processed files names the delivery, which is written last.  So a run that broke
off leaves nothing behind, and a file delivered again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import pipeline, zones
from sensorlake.runtime import written
from sensorlake.sinks.files import replace_partitions, write_dataset
from sensorlake.sources.catalog import qualified
from sensorlake.sources.lines import parsed_feed

CURRENT = "customer_current"
FILES = "processed_files"
START = "start"

FIELDS = {
    CURRENT: schemas.CUSTOMER_FIELDS,
    "customer_trusted": schemas.CUSTOMER_FIELDS,
    "accelerometer_trusted": schemas.ACCELEROMETER_FIELDS,
    "customer_curated": schemas.CUSTOMER_FIELDS,
    "step_trainer_trusted": schemas.STEP_TRAINER_FIELDS,
    "machine_learning_curated": schemas.TRAINING_FIELDS,
}


def current_records(customers: DataFrame) -> DataFrame:
    """The records of each email with its greatest lastupdatedate, null being the lowest."""
    named = customers.where("email IS NOT NULL")
    latest = named.groupBy(F.col("email").alias("_email"), F.hash("email").alias("_spread")).agg(F.max("lastupdatedate").alias("_latest"))
    return named.join(latest, (F.col("email") == F.col("_email")) & F.col("lastupdatedate").eqNullSafe(F.col("_latest"))).select(customers.columns)


def _summed(changes: DataFrame, fields: list[str], amount: Column | str = "change") -> DataFrame:
    """One row per distinct row whose copies differ, with by how many."""
    return changes.groupBy(*fields).agg(F.sum(amount).cast("long").alias("change")).where("change != 0")


def _join_changes(steps: DataFrame, readings: DataFrame) -> DataFrame:
    """Signed training pairs of signed step and phone readings at equal instants."""
    phone = readings.select("timestamp", "user", "x", "y", "z", F.col("change").alias("_copies"))
    paired = steps.join(phone, F.col("sensorreadingtime") == F.col("timestamp"))
    return paired.select(*schemas.TRAINING_FIELDS, (F.col("change") * F.col("_copies")).alias("change"))


class ZoneLogs:
    """The signed logs of one lake's zones."""

    def __init__(self, store: pipeline.ZoneStore):
        self.store, self.spark = store, store.spark

    def _table(self, zone: str) -> tuple[str, str]:
        return self.store.database, f"{zone}_changes"

    def log(self, zone: str) -> DataFrame:
        """The signed rows of all deliveries processed so far."""
        done = self.store.table(FILES).select("delivery").distinct()
        return self.store.table(self._table(zone)[1]).join(done, "delivery", "left_semi").select(*FIELDS[zone], "change")

    def start(self, customers: DataFrame, readings: DataFrame, steps: DataFrame) -> None:
        """Build the zones from the landing tables, with the current customer records only."""

        def put(zone: str, rows: DataFrame) -> DataFrame:
            table = self._table(zone)
            laid = rows.select(*FIELDS[zone], F.lit(1).cast("long").alias("change"), F.lit(START).alias("delivery"))
            write_dataset(laid, self.store.path(table[1]), table=table, fmt="parquet", partition_by=["delivery"])
            return self.store.table(table[1]).select(*FIELDS[zone])

        trusted = put("customer_trusted", zones.customer_trusted(put(CURRENT, current_records(customers))))
        trusted_readings = put("accelerometer_trusted", zones.accelerometer_trusted(readings, trusted))
        curated = put("customer_curated", zones.customer_curated(trusted, readings))
        trusted_steps = put("step_trainer_trusted", zones.step_trainer_trusted(steps, curated))
        put("machine_learning_curated", zones.machine_learning_curated(trusted_steps, trusted_readings))
        files = self.spark.createDataFrame([(None, START)], "path string, delivery string")
        write_dataset(files, self.store.path(FILES), table=(self.store.database, FILES), fmt="parquet")
        for zone in pipeline.ZONE_ORDER:
            self._show(zone)

    def _show(self, zone: str) -> None:
        fields = ", ".join(f"`{f}`" for f in FIELDS[zone])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified(self.store.database, zone)} AS SELECT {fields} FROM "
            f"(SELECT {fields}, explode(array_repeat(0, int(sum(change)))) FROM {qualified(*self._table(zone))} "
            f"WHERE delivery IN (SELECT delivery FROM {qualified(self.store.database, FILES)}) GROUP BY {fields})"
        )

    def deliver(self, lines: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
        """Carry the customer records of new files through all zones.

        Returns one row per zone and distinct row that the zone now holds more or less often:
        zone, every zone's columns (null where the zone lacks them) and change.  `readings` and
        `steps` are the landing tables that the zones were built from.  Lines of files that an
        earlier delivery brought are skipped.
        """
        lines = lines.where("feed = 'customer'").join(self.store.table(FILES).where("path IS NOT NULL").select("path"), "path", "left_anti")
        paths = written(lines.select("path").distinct(), "delivered-files")
        delivery = paths.agg(F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64("path"))))).first()[0]

        def put(zone: str, changes: DataFrame) -> DataFrame:
            table = self._table(zone)
            replace_partitions(changes.select(*FIELDS[zone], "change", F.lit(delivery).alias("delivery")), table, ["delivery"])
            return self.store.table(table[1]).where(F.col("delivery") == delivery).select(*FIELDS[zone], "change")

        def of(zone: str, emails: DataFrame) -> DataFrame:
            return self.log(zone).join(emails, "email", "left_semi").select(*FIELDS[zone], "change")

        fields = schemas.CUSTOMER_FIELDS
        records = written(parsed_feed(lines, "customer").where("email IS NOT NULL").select(*fields), "delivered-customers")
        before = _summed(of(CURRENT, records.select("email").distinct()), fields)
        copies = written(before.withColumn("old", F.col("change")).union(records.select("*", F.lit(1).alias("change"), F.lit(0).alias("old"))), "customer-versions")
        after = current_records(copies)
        customers = put(CURRENT, _summed(after.select(*fields, "change").union(copies.where("old != 0").select(*fields, -F.col("old"))), fields))

        trusted = put("customer_trusted", zones.customer_trusted(customers))
        per_user = _summed(trusted.select(F.col("email").alias("_key"), F.hash("email").alias("_spread"), "change"), ["_key", "_spread"]).drop("_spread")
        trusted_readings = put("accelerometer_trusted", _summed(readings.join(per_user, F.col("user") == F.col("_key")), schemas.ACCELEROMETER_FIELDS))

        # A record is curated once, however many copies are trusted.
        held = of("customer_trusted", trusted.select("email").distinct()).select("*", F.col("change").alias("old"))
        held = held.union(trusted.select("*", F.lit(0).alias("old"))).groupBy(*fields).agg(F.sum("change").alias("new"), F.sum("old").alias("old"))
        turned = held.select(*fields, ((F.col("new") > 0).cast("long") - (F.col("old") > 0).cast("long")).alias("change")).where("change != 0")
        users = readings.select(F.col("user").alias("email")).join(turned.select("email").distinct(), "email", "left_semi").distinct()
        curated = put("customer_curated", turned.join(users, "email", "left_semi"))

        per_device = _summed(curated.where("serialnumber IS NOT NULL").select(F.col("serialnumber").alias("_key"), F.hash("serialnumber").alias("_spread"), "change"), ["_key", "_spread"]).drop("_spread")
        trusted_steps = put("step_trainer_trusted", _summed(steps.join(per_device, F.col("serialnumber") == F.col("_key")), schemas.STEP_TRAINER_FIELDS))

        pairs = _join_changes(trusted_steps, self.log("accelerometer_trusted").union(trusted_readings)).union(_join_changes(self.log("step_trainer_trusted"), trusted_readings))
        training = put("machine_learning_curated", _summed(pairs, schemas.TRAINING_FIELDS))

        write_dataset(paths.withColumn("delivery", F.lit(delivery)), self.store.path(FILES), table=(self.store.database, FILES), fmt="parquet", mode="append")
        changes = dict(zip(pipeline.ZONE_ORDER, (trusted, trusted_readings, curated, trusted_steps, training)))
        return reduce(DataFrame.union, (_in_one_schema(zone, rows) for zone, rows in changes.items()))


def _in_one_schema(zone: str, changes: DataFrame) -> DataFrame:
    """`changes` with the columns of all zones."""
    columns = {f.name: f.dataType for _, schema, _ in schemas.FEEDS.values() for f in schema.fields}
    own = [(F.col(name) if name in changes.columns else F.lit(None)).cast(kind).alias(name) for name, kind in columns.items()]
    return changes.select(F.lit(zone).alias("zone"), *own, "change")
