"""Weighted MinHash signatures by throwing darts.

Each element owns a strip as wide as its weight.  Hashed darts fall on the
strip, each with a height and one of k coordinates, the same for every set that
holds the element.  The lowest dart of each coordinate is the signature's entry.
Two sets share an entry with the probability of their weighted Jaccard
similarity.  A set throws about k log k darts in all, however many elements it
has, so the cost is that of reading the set plus k log k, not the product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from sensorlake.llm.arrow_text import mix

EMPTY = np.uint64(2**64 - 1)
STEP = np.uint64(0xD1342543DE82EF95)


def weighted_elements(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each set with their counts: set numbers, elements, weights."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    codes, distinct = pd.factorize(mix(hashes + owner.astype(np.uint64) * STEP))
    first = np.empty(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return owner[first], hashes[first], np.bincount(codes, minlength=len(distinct)).astype(np.float64)


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_sets: int, k: int) -> np.ndarray:
    """One row of k 32-bit entries for every set; a set without weight has zeros."""
    total = np.bincount(owner, weights, n_sets)
    height = np.divide(k * (np.log(k) + 3), total, out=np.zeros(n_sets), where=total > 0)
    lowest = np.full(n_sets * k, EMPTY)

    width = np.ceil(weights).astype(np.int64)  # a strip is thrown at in columns of width 1
    column = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    column_owner, filled = np.repeat(owner, width), np.minimum(np.repeat(weights, width) - column, 1)
    seeds = mix(np.repeat(elements, width) + column.astype(np.uint64) * STEP)
    open_ = total > 0
    while open_.any():
        take = open_[column_owner]
        _throw(column_owner[take], seeds[take], filled[take], height, lowest, k)
        missing = (lowest.reshape(n_sets, k) == EMPTY).any(axis=1) & open_
        lowest.reshape(n_sets, k)[missing] = EMPTY  # heights are kept relative to the ceiling, so these start anew
        height[missing] *= 2
        open_ = missing
    lowest[lowest == EMPTY] = 0
    return lowest.astype(np.uint32).reshape(n_sets, k)


def _throw(owner: np.ndarray, seeds: np.ndarray, filled: np.ndarray, ceiling: np.ndarray, lowest: np.ndarray, k: int) -> None:
    """Throw all darts below each set's ceiling, from the lowest up."""
    at = np.zeros(len(owner))
    while len(owner):
        seeds = mix(seeds + STEP)
        at = at - np.log(((seeds >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        below = at < ceiling[owner]
        owner, seeds, filled, at = owner[below], seeds[below], filled[below], at[below]
        dart = mix(seeds ^ STEP)
        hit = (dart >> np.uint64(40)).astype(np.float64) * 2.0**-24 < filled
        place = owner[hit] * k + ((dart[hit] & np.uint64(0xFFFF)) % np.uint64(k)).astype(np.int64)
        relative = (at[hit] / ceiling[owner[hit]] * 2.0**32).astype(np.uint64)
        np.minimum.at(lowest, place, (relative << np.uint64(32)) | (seeds[hit] & np.uint64(0xFFFFFFFF)))
