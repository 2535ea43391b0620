"""Find benchmark items inside documents, however long the documents are.

MinHash tells how alike two sets are, and a short item is never like a long
document that contains it.  So items are grouped by size, and for each group a
document is cut into overlapping passages of about twice that size.  A passage
that holds an item is alike enough to share signature entries with it.  Pairs
that share one are verified by the exact share of the item's five-word runs
that the document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrow_text import mix, shingle_hashes, slices, word_hashes

SHINGLE = 5
#: An item of half its group's size with four fifths of its runs in a passage has a similarity of 0.19 to it;
#: the chance that none of 64 entries agrees is then one in a million.
ENTRIES = 64
_FACTORS = mix(np.arange(1, ENTRIES + 1, dtype=np.uint64)) | np.uint64(1)
_LOW = np.uint64(0xFFFF)


def _blocks(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut runs of `counts` entries into blocks: each block's start, and how many blocks a run has."""
    n = -(-counts // size)
    first = np.cumsum(n) - n
    return np.repeat(np.cumsum(counts) - counts - first * size, n) + np.arange(n.sum()) * size, n


class ItemIndex:
    """Signatures of the items, grouped by the power of two that holds their size."""

    def __init__(self, texts: pa.Array):
        hashes, offsets = shingle_hashes(*word_hashes(texts), SHINGLE)
        self.runs = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
        sizes = np.array([len(r) for r in self.runs])
        exponents = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        self.groups = {}
        for exponent in np.unique(exponents[sizes > 0]).tolist():
            members = np.flatnonzero((exponents == exponent) & (sizes > 0))
            flat = np.concatenate([self.runs[i] for i in members])
            starts = np.cumsum(sizes[members]) - sizes[members]
            entries = np.stack([np.minimum.reduceat(flat * f, starts) for f in _FACTORS])
            order = np.argsort(entries, axis=1)
            seen = np.zeros((ENTRIES, int(_LOW) + 1), bool)
            np.put_along_axis(seen, (entries & _LOW).astype(np.int64), True, axis=1)
            self.groups[exponent] = members[order], np.take_along_axis(entries, order, axis=1), seen

    def search(self, hashes: np.ndarray, offsets: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents, items and shares of all pairs where the document has at least that share of the item."""
        counts = np.diff(offsets)
        found = [np.empty(0, np.int64)]
        if self.groups and len(hashes):
            finest = min(self.groups)
            starts, n_finest = _blocks(counts, 1 << finest)
            cuts = {e: _blocks(n_finest, 1 << (e - finest)) for e in self.groups}
            owners = {e: np.repeat(np.arange(len(counts)), n) for e, (_, n) in cuts.items()}
            for k, factor in enumerate(_FACTORS):
                lowest = np.minimum.reduceat(hashes * factor, starts)
                for exponent, (members, entries, seen) in self.groups.items():
                    passage, owner = np.minimum.reduceat(lowest, cuts[exponent][0]), owners[exponent]
                    next_too = owner[1:] == owner[:-1]
                    passage[:-1][next_too] = np.minimum(passage[:-1], passage[1:])[next_too]
                    at = np.flatnonzero(seen[k][(passage & _LOW).astype(np.int64)])
                    a, b = (np.searchsorted(entries[k], passage[at], side) for side in ("left", "right"))
                    n = b - a
                    item = members[k][np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())]
                    found.append(np.repeat(owner[at], n) * len(self.runs) + item)
        docs, items = np.divmod(np.unique(np.concatenate(found)), max(1, len(self.runs)))
        shares = np.array([np.isin(self.runs[i], hashes[offsets[d] : offsets[d + 1]]).mean() for d, i in zip(docs.tolist(), items.tolist())], np.float64)
        enough = shares >= least
        return docs[enough], items[enough], shares[enough]


def find_items(docs: DataFrame, items: DataFrame, least: float = 0.8, items_at_once: int = 20_000) -> DataFrame:
    """(doc_id, item_id, containment) for every item that a document contains.

    `docs` has doc_id and text, `items` item_id and text.  Containment is the
    share of the item's distinct five-word runs that stand in the document, at
    least `least` of them close together.  Words are compared in lower case
    without ASCII punctuation.  A text of one to four words is one run, so such
    an item is found only as a whole document.  Null and empty texts match
    nothing.  Repeated rows are found repeatedly.

    The items are the queries: they are sent to the tasks in blocks of about
    `items_at_once`, and each block reads the documents once.
    """
    spark = docs.sparkSession
    passes = max(1, -(-items.count() // items_at_once))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = []
    for number in range(passes):
        queries = items.where(block == number).select(F.col("item_id").cast("long").alias("item_id"), "text").toArrow().combine_chunks()
        shared = spark.sparkContext.broadcast((ItemIndex(pa.concat_arrays(queries["text"].chunks) if queries.num_rows else pa.array([], pa.string())), queries["item_id"].to_pylist()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index, item_ids = shared.value
            for batch in batches:
                for part in slices(batch, "text", 8 << 20):
                    rows, which, shares = index.search(*shingle_hashes(*word_hashes(part["text"]), SHINGLE), least)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(rows)), pa.array([item_ids[i] for i in which.tolist()], pa.int64()), pa.array(shares)],
                        ["doc_id", "item_id", "containment"],
                    )

        found.append(texts.mapInArrow(search, "doc_id long, item_id long, containment double"))
    return reduce(DataFrame.union, found)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without those that contain an item; rows without doc_id stay."""
    return docs.join(find_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
