"""Ordinary least squares from distributed sums.

The fit needs only the means and the centred cross-products of the features
and the target: two aggregate passes whose results are a few numbers, so the
data never leaves the executors.  The small normal-equation system is solved
on the driver with numpy.  Centring first keeps the sums well conditioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, target: str, features: Sequence[str]) -> dict:
    """Fit target = b0 + sum(b_i * feature_i); return coefficients, r2 and rows.

    Rows with a null target or feature must be filtered out beforehand.
    """
    cols = [target, *features]
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    first = data.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(first["n"])
    if n == 0:
        return {"rows": 0, "intercept": None, "coefficients": [None] * len(features), "r2": None}
    means = {c: first[c] for c in cols}
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    sums = data.agg(*[F.sum(centred[a] * centred[b]).alias(f"{a}__{b}") for a, b in pairs]).first()

    def s(a, b):
        key = f"{a}__{b}" if f"{a}__{b}" in sums.asDict() else f"{b}__{a}"
        return sums[key]

    sxx = np.array([[s(a, b) for b in features] for a in features], dtype=float)
    sxy = np.array([s(a, target) for a in features], dtype=float)
    beta, *_ = np.linalg.lstsq(sxx, sxy, rcond=None)
    intercept = means[target] - float(np.dot(beta, [means[f] for f in features]))
    syy = s(target, target)
    ss_res = syy - float(np.dot(beta, sxy))
    r2 = None if syy == 0 else 1.0 - ss_res / syy
    return {"rows": n, "intercept": float(intercept), "coefficients": [float(b) for b in beta], "r2": r2}
