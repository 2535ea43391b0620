"""Near-duplicate documents: weighted MinHash finds candidates, exact similarity decides.

Documents are compared by their runs of five words, each weighing as often as
it occurs.  Equal word sequences are first reduced to one node.  Nodes that
share a band of their signature are candidates.  Within a band, every node is
compared to the band's least node only.  Where that leaves a band's nodes in
several groups, those outside the largest group are compared to all others of
the band, block by block, and only links are kept.  So no link between groups is
lost, and no group of copies is ever expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrow_text import mix, shingle_hashes, slice_hashes, slices, word_hashes
from sensorlake.llm.dart_minhash import STEP, signatures, weighted_elements
from sensorlake.operators.components import connected_components
from sensorlake.runtime import written

SHINGLE = 5
SIMILARITY = 0.8
ENTRIES, BANDS, ROWS = 128, 25, 5
#: A sketch keeps four bits of every entry, 16 entries in each of these numbers.
SKETCH = [f"s{i}" for i in range(ENTRIES // 16)]
#: Entries of a pair at the least similarity that differ are 24 on average, with a deviation of 4.4.
MOST_DIFFERENT = 42
#: Nodes of a band that are compared to at once.
BLOCK = 1000


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 8 << 20):
            words, offsets = word_hashes(part["text"])
            once = slice_hashes(words, offsets[:-1], offsets[1:])
            again = slice_hashes(mix(words ^ STEP), offsets[:-1], offsets[1:])
            signed = signatures(*weighted_elements(*shingle_hashes(words, offsets, SHINGLE)), part.num_rows, ENTRIES)
            bands = np.zeros((part.num_rows, BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands * STEP + signed[:, row : BANDS * ROWS : ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
            low = (signed & 15).astype(np.uint8)
            sketch = (low[:, ::2] | low[:, 1::2] << 4).view(np.int64)
            has_words = np.diff(offsets) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"], pa.array(once.view(np.int64)), pa.array(again.view(np.int64)),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(has_words * BANDS)]).astype(np.int32), bands[has_words].view(np.int64).ravel()),
                    *map(pa.array, sketch.T.copy()),
                ],
                ["doc_id", "key", "check", "bands", *SKETCH],
            )


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the texts' five-word runs, pair by pair."""
    sides = [shingle_hashes(*word_hashes(x), SHINGLE) for x in (left, right)]
    keys = [mix(h + np.repeat(np.arange(len(left)), np.diff(o)).astype(np.uint64) * STEP) for h, o in sides]
    pair = np.concatenate([np.repeat(np.arange(len(left)), np.diff(o)) for _, o in sides])
    _, first, codes = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    a = np.bincount(codes[: len(keys[0])], minlength=len(first))
    b = np.bincount(codes[len(keys[0]) :], minlength=len(first))
    shared = np.bincount(pair[first], np.minimum(a, b), len(left))
    either = np.bincount(pair[first], np.maximum(a, b), len(left))
    return np.divide(shared, either, out=np.ones(len(left)), where=either > 0)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a", 4 << 20):
            similar = similarities(part["text_a"], part["text_b"]) >= SIMILARITY
            yield part.select(["a", "b"]).filter(pa.array(similar))


def _may_be_similar(left: str, right: str) -> Column:
    """Whether few enough entries of two sketches differ; a few in a million similar pairs fail."""
    differing = F.lit(0)
    for name in SKETCH:
        x = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(0x5555555555555555)
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(0x1111111111111111)
        differing += F.bit_count(x)
    return differing <= MOST_DIFFERENT


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are similar enough."""
    sketches = nodes.select("node", *SKETCH)
    near = pairs.join(sketches.alias("l"), F.col("a") == F.col("l.node")).join(sketches.alias("r"), F.col("b") == F.col("r.node"))
    near = near.where(_may_be_similar("l", "r")).select("a", "b")
    near = near.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    near = near.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return written(near.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long"), "near-duplicate-links")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from queries to the nodes of their block that come before them."""
    key, held, block = None, [], None
    for batch in batches:
        bounds = np.flatnonzero((np.diff(batch["band"].to_numpy()) != 0) | (np.diff(batch["block"].to_numpy()) != 0) | (np.diff(batch["query"].to_numpy()) != 0)) + 1
        for start, end in zip([0, *bounds], [*bounds, batch.num_rows]):
            part = batch.slice(start, end - start)
            if not part.num_rows:
                continue
            if key != (key := (part["band"][0].as_py(), part["block"][0].as_py())):
                held, block = [], None
            if not part["query"][0].as_py():
                held.append(part)
                continue
            block = block or _Block(pa.Table.from_batches(held).combine_chunks())
            for some in slices(part, "text", 1 << 15):
                yield block.links(some)


class _Block:
    """Nodes to compare queries to, indexed by the runs of words in their texts."""

    def __init__(self, rows: pa.Table):
        self.nodes, self.components = rows["node"].to_numpy(), rows["component"].to_numpy()
        text = rows["text"].combine_chunks()
        owner, elements, weights = weighted_elements(*shingle_hashes(*word_hashes(text), SHINGLE))
        order = np.argsort(elements)
        self.owner, self.elements, self.weights = owner[order], elements[order], weights[order]
        self.totals = np.bincount(owner, weights, len(text))

    def links(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """One link for each query and each other component that it is similar to."""
        owner, elements, weights = weighted_elements(*shingle_hashes(*word_hashes(queries["text"]), SHINGLE))
        first, last = (np.searchsorted(self.elements, elements, side) for side in ("left", "right"))
        n = last - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        size = len(self.nodes)
        shared = np.bincount(np.repeat(owner, n) * size + self.owner[at], np.minimum(np.repeat(weights, n), self.weights[at]), queries.num_rows * size)
        shared = shared.reshape(queries.num_rows, size)
        either = np.bincount(owner, weights, queries.num_rows)[:, None] + self.totals - shared
        query, node = np.nonzero((shared >= SIMILARITY * either) & (queries["component"].to_numpy()[:, None] != self.components))
        _, once = np.unique(np.stack([query, self.components[node]]), axis=1, return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(queries["node"].to_numpy()[query[once]]), pa.array(self.nodes[node[once]])], ["a", "b"])


def _links_between_groups(crowded: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that share a band and are in different groups so far."""
    placed = crowded.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    split = sizes.groupBy("band", F.hash("band").alias("_spread")).agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = placed.join(split.where("groups > 1").select("band", "main", blocks.alias("blocks")), "band")
    own = F.struct(F.pmod(F.hash("node"), "blocks").alias("block"), F.lit(0).alias("query"))
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(b.alias("block"), F.lit(1).alias("query")))
    dealt = members.select("band", "node", "component", F.inline(F.when(F.col("component") == F.col("main"), F.array(own)).otherwise(F.concat(F.array(own), every))))
    rows = dealt.join(texts.select(F.col("doc_id").alias("node"), "text"), "node").select("band", "block", "query", "node", "component", "text")
    ordered = rows.repartition("band", "block").sortWithinPartitions("band", "block", "query")
    return written(ordered.mapInArrow(_compare, "a long, b long").distinct(), "near-duplicate-links")


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, class_id) for every row of `docs`.

    class_id is the least doc_id of the documents linked to it, directly or
    through others, by a similarity of 0.8 or more.  Words are compared in
    lower case without ASCII punctuation.  A text of one to four words is one
    run.  Texts without words, null among them, are copies of each other.
    Rows with equal doc_id count as one document.  A row without doc_id cannot
    be named by others and has a null class_id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = written(texts.mapInArrow(_sign, f"doc_id long, key long, check long, bands array<long>, {', '.join(f'{s} long' for s in SKETCH)}"), "near-duplicate-signatures")
    copies = signed.where("doc_id is not null").groupBy("key", "check", F.hash("key").alias("_spread")).agg(
        F.min_by(F.struct("doc_id", "bands", *SKETCH), "doc_id").alias("least")
    )
    nodes = written(copies.select("key", "check", F.col("least.doc_id").alias("node"), "least.bands", *(f"least.{s}" for s in SKETCH)), "near-duplicate-nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band", F.hash("band").alias("_spread")).agg(F.min("node").alias("center"), F.count("*").alias("n")).where("n > 1")
    crowded = written(banded.join(shared.select("band", "center"), "band").where("node != center"), "near-duplicate-bands")
    links = _links(crowded.select(F.col("center").alias("a"), F.col("node").alias("b")).distinct(), nodes, texts)

    groups = connected_components(links, "a", "b")
    found = _links_between_groups(crowded, groups, texts)
    if not found.isEmpty():
        groups = connected_components(found.union(groups.select("node", "component")), "a", "b")

    classes = nodes.join(groups, "node", "left").select("key", "check", F.coalesce("component", "node").alias("class_id"))
    found = signed.select("doc_id", "key", "check").join(classes, ["key", "check"], "left")
    return found.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each class, that with the least doc_id.

    A doc_id that stands in several rows keeps one of them.  Rows without doc_id stay.
    """
    kept = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    unnamed = docs.where("doc_id is null")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(unnamed)
