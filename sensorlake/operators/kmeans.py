"""k-means (Lloyd's algorithm) from given start centres.

Points are first collapsed to distinct coordinates with a weight, which is
exact for k-means and shrinks repeated readings.  The weighted points are
written once; each round is then one aggregate pass: the k centres are
literals in the assignment expression (no join), and per-cluster weighted
sums come back as k rows.  The same pass counts points whose assignment
changed, so the loop stops when nothing moves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.runtime import written


def _assigned(points: DataFrame, columns: Sequence[str], centres: Sequence[Sequence[float]], name: str) -> DataFrame:
    """`points` with the index of the nearest centre in `name`; ties go to the lower index.

    Distances are columns of their own, so each is worked out once per point however
    many comparisons use it.
    """
    dists = {
        f"_d{i}": sum(((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(columns, centre)), F.lit(0.0))
        for i, centre in enumerate(centres)
    }
    names = list(dists)
    nearest = F.when(F.col(names[0]).isNull(), 0)
    for i, own in enumerate(names[:-1]):
        nearest = nearest.when(reduce(Column.__and__, (F.col(own) <= F.col(other) for other in names[i + 1 :])), i)
    return points.withColumns(dists).withColumn(name, nearest.otherwise(len(names) - 1)).drop(*names)


def kmeans(
    points: DataFrame,
    columns: Sequence[str],
    start: Sequence[Sequence[float]],
    max_rounds: int = 30,
) -> list[tuple[int, list[float], int]]:
    """Run Lloyd's algorithm; return (cluster, centre, points) per cluster.

    Each round assigns every point to its nearest centre and moves each
    centre to the mean of its points (a centre with none stays), until no
    assignment changes or `max_rounds` rounds have run.
    """
    weighted = written(
        points.select(*[F.col(c).cast("double").alias(c) for c in columns])
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_w")),
        "weighted-points",
    )
    centres = [list(map(float, c)) for c in start]
    previous = None
    counts = [0] * len(centres)
    for _ in range(max_rounds):
        aggs = [F.sum("_w").alias("n")] + [F.sum(F.col(c) * F.col("_w")).alias(f"s{i}") for i, c in enumerate(columns)]
        frame = _assigned(weighted, columns, centres, "_a")
        if previous is not None:
            frame = _assigned(frame, columns, previous, "_before")
            aggs.append(F.sum(F.when(F.col("_before") != F.col("_a"), F.col("_w")).otherwise(0)).alias("moved"))
        rows = frame.groupBy("_a").agg(*aggs).collect()  # one row per cluster
        moved = sum(r["moved"] for r in rows) if previous is not None else None
        counts = [0] * len(centres)
        new_centres = [list(c) for c in centres]
        for r in rows:
            counts[r["_a"]] = int(r["n"])
            if r["n"]:
                new_centres[r["_a"]] = [r[f"s{i}"] / r["n"] for i in range(len(columns))]
        if moved == 0:
            break
        previous, centres = centres, new_centres
    return [(i, centres[i], counts[i]) for i in range(len(centres))]
