"""Curated customers' dates for research, in groups that nobody stands out from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import utc_day
from sensorlake.operators.mondrian import group_points
from sensorlake.operators.relational import key_counts
from sensorlake.plans import zones

DATES = {"birth": "birthday", "registered": "registrationdate", "consent": "sharewithresearchasofdate"}


def _real_date(text: Column) -> Column:
    """The date written as YYYY-MM-DD or MM/DD/YYYY, null if there is no such day."""
    iso = F.regexp_replace(text, r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$1-$2")
    return F.when(iso.rlike(r"^\d{4}-\d{2}-\d{2}$"), iso.try_cast("date"))


def k_anonymous_customers(customers: DataFrame, readings: DataFrame, k: int = 5) -> DataFrame:
    """Groups of at least `k` curated customers: the ranges of their dates and how many readings they sent.

    A person is an email, with the least birthday, registration day and consent day of its
    records.  People who lack one of these are left out.  Nobody's three dates all lie in
    the ranges of another group.
    """
    curated = zones.customer_curated(zones.customer_trusted(customers), readings)
    people = curated.groupBy("email").agg(
        F.min(_real_date(F.col("birthday"))).alias("birth"), utc_day(F.min("registrationdate")).alias("registered"), utc_day(F.min("sharewithresearchasofdate")).alias("consent")
    )
    sent = key_counts(readings, "user")
    people = people.dropna(subset=list(DATES)).join(sent, F.col("email") == F.col("_key"))
    points = people.groupBy(*(F.unix_date(d).alias(d) for d in DATES)).agg(F.count("*").alias("people"), F.sum("_copies").alias("readings"))
    groups = group_points(points, list(DATES), "people", k).groupBy("group")
    ranges = [F.date_from_unix_date(end(d)).alias(f"{d}_{side}") for d in DATES for side, end in (("from", F.min), ("to", F.max))]
    return groups.agg(F.sum("people").alias("people"), *ranges, F.sum("readings").alias("readings")).drop("group")
