"""Running the zone jobs: landing -> trusted -> curated, as catalog tables.

Each step builds its output from the tables its predecessors registered
(read back by catalog name), checks it with its quality rules, publishes the
results best effort, writes the output under ``<root>/<entity>/<zone>/``
and registers it in one database.  Steps run in dependency order and an
exception in a write stops the run before any later step starts.  Writes
overwrite, so a rerun replaces all five tables instead of doubling them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import named
from sensorlake.operators import quality
from sensorlake.plans import zones
from sensorlake.runtime import new_run_folder
from sensorlake.sinks.files import write_dataset
from sensorlake.sources.catalog import ensure_database, qualified, read_catalog_table

log = logging.getLogger(__name__)

# Output table -> (entity folder, zone folder).  The training table lives
# beside the step-trainer data, under step_trainer/curated/.
ZONE_LOCATIONS = {
    "customer_trusted": ("customer", "trusted"),
    "accelerometer_trusted": ("accelerometer", "trusted"),
    "customer_curated": ("customer", "curated"),
    "step_trainer_trusted": ("step_trainer", "trusted"),
    "machine_learning_curated": ("step_trainer", "curated"),
}

ZONE_ORDER = list(ZONE_LOCATIONS)

DEFAULT_RULES = [(1, quality.column_count(">", 0))]


@dataclass
class ZoneStore:
    """Where a lake's zone tables live: a storage root, a catalog database
    an output format (JSON by default) with its compression, and each zone's partition columns (none by default)."""

    spark: SparkSession
    root: str
    database: str = "sensorlake"
    fmt: str = "json"
    compression: str | None = None
    results_table: str = "quality_results"
    rules: dict[str, list[tuple[int, str]]] = field(default_factory=dict)
    partition_by: dict[str, Sequence[str]] = field(default_factory=dict)
    pending_results: list[tuple] = field(default_factory=list)
    pending_observations: list[tuple] = field(default_factory=list)

    def __post_init__(self) -> None:
        ensure_database(self.spark, self.database, f"{self.root}/_catalog/{self.database}.db")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "lake", **kw) -> "ZoneStore":
        """A store in a new folder under the cluster's shared folder, with
        its own catalog database (unless one is given), so one run never
        attaches to tables another run registered."""
        root = new_run_folder(spark, purpose)
        kw.setdefault("database", "sensorlake_" + root.rsplit("-", 1)[-1])
        if kw.get("fmt", cls.fmt) == "json":  # it repeats every field's name in every row
            kw.setdefault("compression", "gzip")
        return cls(spark, root, **kw)

    def path(self, table: str) -> str:
        entity, zone = ZONE_LOCATIONS.get(table, (table, "data"))
        return f"{self.root}/{entity}/{zone}/"

    def table(self, name: str) -> DataFrame:
        return read_catalog_table(self.spark, self.database, name)

    def results_name(self) -> str:
        return qualified(self.database, self.results_table)

    def check(self, name: str, df: DataFrame, context: str | None = None) -> list[tuple]:
        """Evaluate the table's rules and queue the results for publishing;
        never raises for a failing rule."""
        rules = self.rules.get(name, DEFAULT_RULES)
        try:
            rows = quality.evaluate(df, rules, ruleset=name)
        except Exception as exc:  # evaluation problems must not block the write
            log.warning("quality evaluation of %s failed: %s", name, exc)
            return []
        self.pending_results.append((context or name, rows))
        return rows

    def flush(self) -> None:
        """Publish queued quality results and write observations, best
        effort: one write per table however many steps ran."""
        results, self.pending_results = self.pending_results, []
        if results:
            quality.publish_many(self.spark, results, self.results_name())
        observations, self.pending_observations = self.pending_observations, []
        if not observations:
            return
        try:
            frame = self.spark.createDataFrame(observations, "table_name string, metric string, value double")
            frame.write.mode("append").format("parquet").saveAsTable(qualified(self.database, "zone_observations"))
        except Exception as exc:  # observations are informational only
            log.warning("recording observations failed: %s", exc)

    def publish_zone(self, name: str, df: DataFrame, mode: str = "overwrite", flush: bool = True, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write and register one zone output, then check it; return it read
        by name.  `partition_by` overrides the store's partition columns.

        Row and non-null counts are observed while the output is written
        (no extra pass) and recorded in ``zone_observations``.  Rules that
        need the data are evaluated on the written table, so the transform
        is not computed twice.  Neither step can block the write.
        """
        observation = Observation(f"{name}_write")
        observed = df.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            *[F.count(named(c)).alias(f"non_null:{c}") for c in df.columns],
        )
        write_dataset(observed, self.path(name), table=(self.database, name), fmt=self.fmt, mode=mode, partition_by=partition_by or self.partition_by.get(name, ()), compression=self.compression)
        try:
            self.pending_observations += [(name, m, float(v)) for m, v in observation.get.items()]
        except Exception as exc:  # observations are informational only
            log.warning("reading observations of %s failed: %s", name, exc)
        table = self.table(name)
        self.check(name, table)
        if flush:
            self.flush()
        return table


def run_customer_trusted(store: ZoneStore, customer_landing: DataFrame, flush: bool = True) -> DataFrame:
    return store.publish_zone("customer_trusted", zones.customer_trusted(customer_landing), flush=flush)


def run_accelerometer_trusted(store: ZoneStore, accelerometer_landing: DataFrame, flush: bool = True) -> DataFrame:
    trusted = store.table("customer_trusted")
    return store.publish_zone(
        "accelerometer_trusted", zones.accelerometer_trusted(accelerometer_landing, trusted), flush=flush
    )


def run_customer_curated(store: ZoneStore, flush: bool = True) -> DataFrame:
    trusted = store.table("customer_trusted")
    readings = store.table("accelerometer_trusted")
    return store.publish_zone("customer_curated", zones.customer_curated(trusted, readings), flush=flush)


def run_step_trainer_trusted(store: ZoneStore, step_trainer_landing: DataFrame, flush: bool = True) -> DataFrame:
    curated = store.table("customer_curated")
    return store.publish_zone(
        "step_trainer_trusted", zones.step_trainer_trusted(step_trainer_landing, curated), flush=flush
    )


def run_machine_learning_curated(store: ZoneStore, flush: bool = True) -> DataFrame:
    steps = store.table("step_trainer_trusted")
    readings = store.table("accelerometer_trusted")
    return store.publish_zone(
        "machine_learning_curated", zones.machine_learning_curated(steps, readings), flush=flush
    )


def run(
    store: ZoneStore,
    customer_landing: DataFrame,
    accelerometer_landing: DataFrame,
    step_trainer_landing: DataFrame,
    until: str = "machine_learning_curated",
) -> DataFrame:
    """Run the zone jobs in order up to and including `until`; return that
    table as read back from the catalog.  Quality results and observations
    of all steps are published once at the end, also when a step fails."""
    steps = {
        "customer_trusted": lambda: run_customer_trusted(store, customer_landing, flush=False),
        "accelerometer_trusted": lambda: run_accelerometer_trusted(store, accelerometer_landing, flush=False),
        "customer_curated": lambda: run_customer_curated(store, flush=False),
        "step_trainer_trusted": lambda: run_step_trainer_trusted(store, step_trainer_landing, flush=False),
        "machine_learning_curated": lambda: run_machine_learning_curated(store, flush=False),
    }
    out = None
    try:
        for name in ZONE_ORDER:
            out = steps[name]()
            if name == until:
                break
    finally:
        store.flush()
    return out
