"""The five zone transforms, as pure functions of DataFrames.

    customer_landing --research consent present--> customer_trusted
    accelerometer_landing x customer_trusted (user = email) --> accelerometer_trusted
    customer_trusted with a trusted reading, distinct --> customer_curated
    step_trainer_landing x customer_curated (serial) --> step_trainer_trusted
    step_trainer_trusted x accelerometer_trusted (same instant) --> machine_learning_curated

Semantics kept on purpose:
  * consent is a null test: any value counts, including 0; readings taken
    before the consent date stay;
  * filtering joins multiply: a reading appears once per trusted record of
    its email, a step reading once per curated record of its serial;
  * keys match exactly (case and blanks matter) and nulls match nothing;
  * DISTINCT covers the whole customer row, so differing versions survive;
  * the training join matches on time alone, so it can pair two people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.relational import (
    align_on_time,
    join_keep_left,
    matching_rows,
    require_present,
    with_copies,
)
from sensorlake.runtime import written


def customer_trusted(customers: DataFrame) -> DataFrame:
    """Customer records that carry a research-consent date; all columns,
    including undeclared ones, pass through unchanged."""
    return require_present(customers, "sharewithresearchasofdate")


def accelerometer_trusted(readings: DataFrame, trusted_customers: DataFrame) -> DataFrame:
    """Readings whose user is the email of a trusted record, once per record."""
    kept = join_keep_left(readings, trusted_customers, "user", "email")
    return kept.select(*[F.col(c) for c in schemas.ACCELEROMETER_FIELDS])


def customer_curated(trusted_customers: DataFrame, trusted_readings: DataFrame) -> DataFrame:
    """Distinct trusted records (all ten declared columns) with a trusted reading."""
    customers = trusted_customers.select(*[F.col(c) for c in schemas.CUSTOMER_FIELDS])
    return matching_rows(customers, trusted_readings, "email", "user")


def step_trainer_trusted(steps: DataFrame, curated_customers: DataFrame) -> DataFrame:
    """Step readings whose serial belongs to a curated record, once per record."""
    return join_keep_left(steps, curated_customers, "serialnumber", "serialnumber")


def machine_learning_curated(trusted_steps: DataFrame, trusted_readings: DataFrame) -> DataFrame:
    """Every trusted step reading paired with every trusted phone reading at
    exactly the same instant."""
    return align_on_time(
        trusted_steps,
        trusted_readings,
        "sensorreadingtime",
        "timestamp",
        schemas.STEP_TRAINER_FIELDS,
        ["user", "x", "y", "z"],
    )


def all_zones(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> dict[str, DataFrame]:
    """The five zone outputs composed lazily from the three landing feeds."""
    ct = customer_trusted(customers)
    at = accelerometer_trusted(readings, ct)
    # A trusted record has a trusted reading exactly when its email is some
    # landing user, so the curated zone needs only distinct landing users,
    # not the multiplied trusted readings.
    cc = customer_curated(ct, readings)
    st = step_trainer_trusted(steps, cc)
    ml = machine_learning_curated(st, at)
    return {
        "customer_trusted": ct,
        "accelerometer_trusted": at,
        "customer_curated": cc,
        "step_trainer_trusted": st,
        "machine_learning_curated": ml,
    }


def counted_zones(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> dict[str, list[DataFrame]]:
    """The five zones for reports: their rows with the number of `_copies`, not repeated.

    The trusted and curated zones are written once, so a report that looks at them in several
    ways reads each landing table once.  The training table comes as two frames, its device
    columns and its phone columns; a row there counts for all pairs it is in, and no pair is built.
    """
    one = F.lit(1).cast("long").alias("_copies")
    trusted = written(customer_trusted(customers).select("*", one), "trusted-customers")
    phone = written(with_copies(readings, trusted, "user", "email"), "trusted-readings")
    curated = written(customer_curated(trusted, phone).select("*", one), "curated-customers")
    device = written(with_copies(steps, curated, "serialnumber", "serialnumber"), "trusted-steps")

    def in_pairs(rows: DataFrame, instant: str, others: DataFrame, other_instant: str, columns: list[str]) -> DataFrame:
        counts = others.where(F.col(other_instant).isNotNull()).groupBy(F.col(other_instant).alias("_t"), F.hash(other_instant).alias("_spread")).agg(F.sum("_copies").alias("_others"))
        return rows.join(counts, F.col(instant) == F.col("_t")).select(*columns, (F.col("_copies") * F.col("_others")).alias("_copies"))

    return {
        "customer_trusted": [trusted],
        "accelerometer_trusted": [phone],
        "customer_curated": [curated],
        "step_trainer_trusted": [device],
        "machine_learning_curated": [
            in_pairs(device, "sensorreadingtime", phone, "timestamp", schemas.STEP_TRAINER_FIELDS), in_pairs(phone, "timestamp", device, "sensorreadingtime", ["user", "x", "y", "z"]),
        ],
    }
