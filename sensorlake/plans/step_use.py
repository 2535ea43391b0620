"""Recognise from a phone's motion that its owner is on the step trainer.

Motion is summarised in windows of five seconds.  Training learns from windows in
which the owner's device did or did not send readings; the saved model then
scores windows by the phone alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import floor_to, magnitude
from sensorlake.plans import zones
from sensorlake.runtime import written

WINDOW_MS = 5_000
AXES = ("x", "y", "z", "m")
#: For each axis its spread, how far it moves from reading to reading, and the ratio of the two, which tells slow from fast motion.
FEATURES = [f"{kind}_{axis}" for axis in AXES for kind in ("spread", "change", "pace")]


def motion_windows(readings: DataFrame) -> DataFrame:
    """FEATURES per user and window with a reading.  Repeated readings count once;
    what a window lacks the values for is 0."""
    rows = readings.where("user IS NOT NULL AND timestamp IS NOT NULL").select("user", "timestamp", "x", "y", "z").distinct()
    rows = rows.withColumns({"window_start": floor_to(F.col("timestamp"), WINDOW_MS), "m": magnitude(F.col("x"), F.col("y"), F.col("z"))})
    in_order = Window.partitionBy("user", "window_start").orderBy("timestamp", "x", "y", "z")
    rows = rows.withColumns({f"d{a}": F.abs(F.col(a) - F.lag(a).over(in_order)) for a in AXES})
    spread = [F.coalesce(F.stddev_pop(a), F.lit(0.0)).alias(f"spread_{a}") for a in AXES]
    change = [F.coalesce(F.avg(f"d{a}"), F.lit(0.0)).alias(f"change_{a}") for a in AXES]
    windows = rows.groupBy("user", "window_start").agg(*spread, *change)
    return windows.withColumns({f"pace_{a}": F.when(F.col(f"spread_{a}") > 0, F.col(f"change_{a}") / F.col(f"spread_{a}")).otherwise(0.0) for a in AXES})


def labelled_windows(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Motion windows of consenting customers, and whether a device of theirs was in use."""
    owners = zones.customer_trusted(customers).where("email IS NOT NULL").select(F.col("email").alias("user"), "serialnumber").distinct()
    active = steps.select("serialnumber", floor_to(F.col("sensorreadingtime"), WINDOW_MS).alias("window_start")).distinct()
    used = active.join(owners, "serialnumber").select("user", "window_start").distinct().withColumn("in_use", F.lit(True))
    windows = motion_windows(readings.join(owners, "user", "left_semi"))
    return windows.join(used, ["user", "window_start"], "left").withColumn("in_use", F.coalesce("in_use", F.lit(False)))


def train(windows: DataFrame, path: str, trees: int = 60, depth: int = 6) -> bool:
    """Fit a random forest to labelled windows and save it under `path`.

    Used and unused windows weigh the same in total.  Without both kinds there is
    nothing to learn: no model is saved, and the answer is False."""
    counts = {r["in_use"]: r["count"] for r in windows.groupBy("in_use").count().collect()}
    if len(counts) < 2:
        return False
    weight = F.when(F.col("in_use"), 0.5 / counts[True]).otherwise(0.5 / counts[False]) * sum(counts.values())
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, seed=7)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest])
    pipeline.fit(windows.withColumns({"label": F.col("in_use").cast("double"), "weight": weight})).write().save(path)
    return True


def score(windows: DataFrame, path: str) -> DataFrame:
    """`windows` with the probability of use by the model saved under `path`."""
    scored = PipelineModel.load(path).transform(windows)
    return scored.select(*windows.columns, vector_to_array("probability")[1].alias("score"))


def detect_use(customers: DataFrame, readings: DataFrame, steps: DataFrame, from_ms: int, path: str) -> DataFrame:
    """Learn from the windows before `from_ms`, save the model under `path` and score the others.

    Returns user, window_start, in_use, score and predicted (a score of 0.5 or more).
    Every score is 0 if the earlier windows are all alike.
    """
    windows = written(labelled_windows(customers, readings, steps), "motion-windows")
    later = windows.where(F.col("window_start") >= from_ms)
    learned = train(windows.where(F.col("window_start") < from_ms), path)
    scored = score(later, path) if learned else later.withColumn("score", F.lit(0.0))
    return scored.select("user", "window_start", "in_use", "score", (F.col("score") >= 0.5).alias("predicted"))
