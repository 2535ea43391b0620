"""Deal documents to shards of equal bytes by a histogram sort.

Documents are ordered by a hash of their text, so equal texts stand together.
The boundaries between shards are found before any row moves: each round counts
the exact bytes between probes in every boundary's interval and narrows the
interval, until a probe is close enough to the boundary's share.  Only then are
the rows exchanged, once.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import chunk_of, chunk_offsets, random_key
from sensorlake.runtime import written

PROBES = 256
KEY_BITS = 63


class Interval(NamedTuple):
    """Where a boundary lies: text keys from `low` on, or, within one text key, document keys."""

    text_key: int | None
    low: int
    bits: int


def _bytes_between_probes(keys: DataFrame, intervals: list[Interval]) -> dict[tuple[int, int], int]:
    """Bytes of all rows by interval and by the probe they follow."""
    bins = F.lit(None).cast("int")
    for i, (text_key, low, bits) in enumerate(intervals):
        key = F.col("_text_key" if text_key is None else "_doc_key")
        inside = (key >= low) & (key <= low + (1 << bits) - 1)
        if text_key is not None:
            inside &= F.col("_text_key") == text_key
        bins = F.when(inside, i * PROBES + F.shiftright(key - low, max(0, bits - 8)).cast("int")).otherwise(bins)
    found = keys.groupBy(bins.alias("bin")).agg(F.sum("size").alias("size")).where("bin is not null").collect()
    return {divmod(r["bin"], PROBES): r["size"] for r in found}


def find_splitters(keys: DataFrame, n_shards: int, tolerance: float = 0.002) -> list[tuple[int, int]]:
    """The least (text key, document key) of every shard but the first.

    `keys` has _text_key, _doc_key and size.  A boundary is settled when the
    bytes below it are within `tolerance` of a shard's share.  The driver gets
    at most `PROBES` sums for each open boundary a round, whatever the input.
    A group of equal texts is cut only if no place beside it is close enough.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / n_shards
    open_ = {j: (Interval(None, 0, KEY_BITS), 0) for j in range(1, n_shards)}
    settled: dict[int, tuple[int, int]] = {}
    while open_:
        intervals = sorted({i for i, _ in open_.values()}, key=str)
        sums = _bytes_between_probes(keys, intervals)
        still = {}
        for j, (interval, below) in open_.items():
            at, step = intervals.index(interval), max(0, interval.bits - 8)
            for k in range(1 << min(8, interval.bits)):
                inside = sums.get((at, k), 0)
                if below + inside >= share * j:
                    break
                below += inside
            under, over = share * j - below, below + inside - share * j
            first, after = interval.low + (k << step), interval.low + (k + 1 << step)
            if min(under, over) <= tolerance * share or step == 0 and interval.text_key is not None:
                edge = first if under <= over else after
                settled[j] = (edge, 0) if interval.text_key is None else (interval.text_key, edge)
            elif step == 0:
                still[j] = (Interval(first, 0, KEY_BITS), below)
            else:
                still[j] = (Interval(interval.text_key, first, step), below)
        open_ = still
    return [settled[j] for j in sorted(settled)]


def _literal(key: int) -> Column:
    return F.lit(min(key, 2**63 - 1)).cast("long")


def shard_documents(docs: DataFrame, n_shards: int = 16, text: str = "text", tolerance: float = 0.002) -> DataFrame:
    """Every row of `docs` with its size, shard (from 0) and slot in the shard.

    A document's size is its text's UTF-8 bytes plus 1; null counts as empty.
    Shards differ by at most twice `tolerance` of their share and one document.
    Slots run from 0 without gaps, in random but repeatable order.  Rows that
    are equal in text and doc_id get neighbouring slots in any order.  Columns
    of `docs` that are named like an added one are replaced.
    """
    docs = docs.drop("size", "shard", "slot", "_text_key", "_doc_key", "_chunk", "_before")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    rows = docs.withColumns({"size": size, "_text_key": random_key(text), "_doc_key": random_key("doc_id", text)})
    keys = written(rows.select("_text_key", "_doc_key", "size"), "shard-keys")
    after = [
        ((F.col("_text_key") > _literal(a)) | ((F.col("_text_key") == _literal(a)) & (F.col("_doc_key") >= _literal(b)))).cast("int")
        for a, b in find_splitters(keys, n_shards, tolerance)
    ]
    shard = reduce(Column.__add__, after, F.lit(0)).cast("int")
    offsets = chunk_offsets(keys.withColumn("shard", shard), ["shard"], "_doc_key", F.count("*"))
    placed = rows.withColumns({"shard": shard, "_chunk": chunk_of("_doc_key")}).join(offsets, ["shard", "_chunk"])
    slot = F.col("_before") + F.row_number().over(Window.partitionBy("shard", "_chunk").orderBy("_doc_key")) - 1
    return placed.select(*docs.columns, "size", "shard", slot.cast("long").alias("slot"))
