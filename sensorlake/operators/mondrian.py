"""Groups of at least k points with boxes that hold no other group's points.

A box is cut in two at a value of one dimension, as evenly as possible, for as
long as both halves keep at least k.  Boxes with many points are cut with
aggregates over all of them at once; smaller ones are finished inside tasks by
the same rule, so where one way ends and the other begins changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.runtime import written


def _best_cut(points: np.ndarray, weights: np.ndarray, k: int) -> tuple[int, int] | None:
    """Dimension and value of the most even cut with k on either side; the first of equal ones."""
    best, found = k - 1, None
    for dimension, values in enumerate(points.T):
        distinct, place = np.unique(values, return_inverse=True)
        below = np.cumsum(np.bincount(place, weights))
        smaller = np.minimum(below, weights.sum() - below)
        at = int(np.argmax(smaller))
        if smaller[at] > best:
            best, found = smaller[at], (dimension, distinct[at])
    return found


def _labels(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The number of each point's group."""
    labels, boxes, count = np.zeros(len(points), np.int64), [np.arange(len(points))], 0
    while boxes:
        own = boxes.pop()
        cut = _best_cut(points[own], weights[own], k)
        if cut is None:
            labels[own] = count
            count += 1
        else:
            low = points[own, cut[0]] <= cut[1]
            boxes += [own[low], own[~low]]
    return labels


def _cut_large(points: DataFrame, dimensions: Sequence[str], weight: str, k: int, at_once: int) -> DataFrame:
    """Cut every box of over `at_once` points, until there is none or it can't be cut."""
    boxes = written(points.withColumns({"_box": F.lit(0).cast("long"), "_open": F.lit(True)}), "boxes")
    while True:
        large = boxes.where("_open").groupBy("_box").agg(F.count("*").alias("n")).where(F.col("n") > at_once).select("_box")
        if large.isEmpty():
            return boxes.drop("_open")
        values = F.explode(F.array(*(F.struct(F.lit(i).alias("dimension"), F.col(d).alias("value")) for i, d in enumerate(dimensions)))).alias("v")
        counts = boxes.join(large, "_box", "left_semi").select("_box", weight, values).groupBy("_box", "v").agg(F.sum(weight).alias("n")).select("_box", "v.*", "n")
        line = Window.partitionBy("_box", "dimension")
        below = F.sum("n").over(line.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
        smaller = F.least(below, F.sum("n").over(line) - below).alias("smaller")
        # The most even cut; of equal ones that of the first dimension with the least value.
        cuts = counts.select("_box", "dimension", "value", smaller).where(F.col("smaller") >= k)
        cuts = cuts.groupBy("_box").agg(F.max(F.struct("smaller", (-F.col("dimension")).alias("d"), (-F.col("value")).alias("v"))).alias("c"))
        cuts = cuts.select("_box", (-F.col("c.d")).alias("_dimension"), (-F.col("c.v")).alias("_value"))
        here = F.element_at(F.array(*dimensions), F.col("_dimension") + 1)
        cut = boxes.join(large.withColumn("_large", F.lit(True)), "_box", "left").join(cuts, "_box", "left")
        half = F.when(F.col("_dimension").isNotNull(), 2 * F.col("_box") + 1 + (here > F.col("_value")).cast("int")).otherwise(F.col("_box"))
        still = F.col("_open") & (F.col("_large").isNull() | F.col("_dimension").isNotNull())
        boxes = written(cut.select(*points.columns, half.alias("_box"), still.alias("_open")), "boxes")


def group_points(points: DataFrame, dimensions: Sequence[str], weight: str, k: int, at_once: int = 50_000) -> DataFrame:
    """`points` with `group`, an array that names each point's group.

    `dimensions` are whole numbers without nulls, and no two rows are equal in all of them; `weight`
    is how many members a row stands for.  Every group has at least `k` members, and none could be
    cut at a value of one dimension with `k` left on either side.  With fewer than `k` members in
    all there is no group, and no row.
    """
    if (points.agg(F.sum(weight)).first()[0] or 0) < k:
        return points.withColumn("group", F.array().cast("array<long>")).limit(0)
    boxes = _cut_large(points, dimensions, weight, k, at_once)

    def finished(box: pd.DataFrame) -> pd.DataFrame:
        return box.assign(_label=_labels(box[list(dimensions)].to_numpy(), box[weight].to_numpy(), k))

    schema = boxes.withColumn("_label", F.lit(0).cast("long")).schema
    return boxes.groupBy("_box").applyInPandas(finished, schema).withColumn("group", F.array("_box", "_label")).drop("_box", "_label")
