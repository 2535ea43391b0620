"""A hash tree over a dataset, to prove single documents against one root.

Every document is a leaf.  Three neighbours at a time are hashed into one node
until one is left: first the documents of each source, then the sources.  Who
keeps only the root can later check any document with the hashes of its
neighbours on the way up, without reading the others.

A source may hold any share of the documents, so trees are worked on in
superblocks of a few thousand neighbours.  On the way up each superblock is
reduced to one node, which is a leaf of the next layer.  On the way down the
nodes of a superblock meet the proof of its own node, in one cogrouped task,
and get their own: their neighbours inside the superblock, then those outside.

Digests are lower-case hex text of SHA-256, also where they are hashed again.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.runtime import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
#: Levels of a tree that one task works on: 2,187 neighbours.
LEVELS = 7


def _hash(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def leaf_digest(*fields: str) -> Column:
    """Digest of a row: each field as its byte count, a colon and the value, or a dash for null."""
    said = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(s).cast("string"), F.lit(":"), s), F.lit("-")) for s in said)), 256)


def _levels(nodes: int) -> int:
    """Levels above this many neighbours until one node is left."""
    count = 0
    while nodes > 1:
        nodes, count = -(-nodes // RUN), count + 1
    return count


def _reduce(hashes: list[str], total: int, levels: int) -> list[list[str]]:
    """A superblock from its nodes up to one; `total` nodes are in the whole layer."""
    found = [hashes]
    for _ in range(min(levels, _levels(total))):
        last = found[-1]
        found.append([_hash("".join(last[i : i + RUN])) for i in range(0, len(last), RUN)])
    return found


def _neighbours(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands left and right of node `at` in its run, level by level."""
    left, right = [], []
    for nodes in levels[:-1]:
        first = at - at % RUN
        left.append("".join(nodes[first:at]))
        right.append("".join(nodes[at + 1 : first + RUN]))
        at //= RUN
    return left, right


def _meet(nodes: pd.DataFrame, outer: pd.DataFrame, levels: int) -> tuple[list[tuple[list[str], list[str]]], list[str], list[str]]:
    """Every node's neighbours inside its superblock, and those of the superblock's own node."""
    block = _reduce(nodes["node"].tolist(), int(nodes["total"].iloc[0]), levels)
    return [_neighbours(block, i) for i in range(len(nodes))], list(outer["left"].iloc[0]), list(outer["right"].iloc[0])


def fold(node: str, left: list[str], right: list[str]) -> str:
    """The root that a node and its proof lead to."""
    for a, b in zip(left, right):
        node = _hash(a + node + b)
    return node


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with `place`, their rank within their `tree` by `order`, and `total`, the tree's size.

    Rows are range-sorted, so a tree may span many tasks; ranks come from row
    numbers inside a task and the counts of the tasks before it.
    """
    laid = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    laid = written(laid.withColumn("_row", F.monotonically_increasing_id()), "tree-order")
    laid = laid.withColumn("_task", F.shiftright("_row", 33))
    parts = laid.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("total"))
    return laid.join(starts, ["tree", "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")


def _superblock(levels: int) -> Column:
    return F.floor(F.col("place") / RUN**levels).alias("block")


def _climb(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Layers of a forest, from its leaves to one node per tree."""

    def reduced(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        total = int(nodes["total"].iloc[0])
        top = _reduce(nodes.sort_values("place")["node"].tolist(), total, levels)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "total": [-(-total // RUN**levels)], "node": [top]})

    layers = [leaves]
    while True:
        nodes = layers[-1].select("tree", "place", "total", "node")
        up = nodes.groupBy("tree", _superblock(levels)).applyInPandas(reduced, "tree string, place long, total long, node string")
        layers.append(written(up, "tree-layer"))
        if layers[-1].where("total > 1").isEmpty():
            return layers


def _descend(layers: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """The proof of every node of the first layer, given those of the nodes above the last one."""

    def joined(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        inner, left, right = _meet(nodes, outer, levels)
        return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "left": [a + left for a, _ in inner], "right": [b + right for _, b in inner]})

    for layer in reversed(layers):
        nodes = layer.select("tree", "place", "total", "node", _superblock(levels))
        proofs = nodes.groupBy("tree", "block").cogroup(proofs.groupBy("tree", "place")).applyInPandas(
            joined, "tree string, place long, left array<string>, right array<string>"
        )
    return proofs


def check_documents(docs: DataFrame, received: str = "received_text", levels: int = LEVELS) -> DataFrame:
    """Prove every document as received against the root of the documents as listed.

    `docs` has doc_id, source, lang, n_chars and text, and in `received` the
    text that arrived.  Returns one row per row of `docs`: doc_id, leaf (digest
    of the listed document), subroot (of its source), root, proof_sha256 (digest
    of all neighbours on the way up, left to right), folded_root (what the
    received document and the listed neighbours lead to) and verified, whether
    that is the root.

    Documents of a source stand in ascending doc_id order, those without one
    first; equal ones in the order of their digests.  Documents without source
    are a source of their own, before the others.  Any field may be null.  An
    empty table has no rows.  Other columns are ignored.  One task works on 3 to the
    power of `levels` neighbours at a time, which changes no result.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    arrived = F.when(~F.col("text").eqNullSafe(F.col(received)), leaf_digest(*FIELDS[:-1], received))
    digests = written(docs.select("doc_id", tree.alias("tree"), leaf_digest(*FIELDS).alias("node"), arrived.alias("arrived")), "leaves")
    leaves = _placed(digests, ["doc_id", "node", "arrived"])
    layers = _climb(leaves, levels)

    # The sources' top nodes are the leaves of one more tree.
    sources = _placed(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), ["source"])
    above = _climb(sources, levels)
    start = F.lit(0).cast("long").alias("place")
    none = F.array().cast("array<string>")
    proofs = _descend(above[:-1], above[-1].select("tree", start, none.alias("left"), none.alias("right")), levels)
    roots = sources.join(above[-1].select("tree", F.col("node").alias("root")), "tree").select("tree", "place", "source", F.col("node").alias("subroot"), "root")
    tops = written(proofs.join(roots, ["tree", "place"]).select(F.col("source").alias("tree"), "left", "right", "subroot", "root"), "source-proofs")

    def finished(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place")
        inner, left, right = _meet(nodes, outer, levels)
        paths = [(a + left, b + right) for a, b in inner]
        ends = [arrived if isinstance(arrived, str) else leaf for leaf, arrived in zip(nodes["node"], nodes["arrived"])]
        return pd.DataFrame({
            "doc_id": nodes["doc_id"].tolist(), "leaf": nodes["node"].tolist(), "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0],
            "proof_sha256": [_hash("".join(x + y for x, y in zip(a, b))) for a, b in paths],
            "folded_root": [fold(end, a, b) for end, (a, b) in zip(ends, paths)],
        })

    blocks = _descend(layers[1:-1], tops.select("tree", start, "left", "right"), levels).join(tops.select("tree", "subroot", "root"), "tree")
    # As text, since pandas makes floats of numbers with nulls among them.
    nodes = leaves.select("tree", "place", "total", F.col("doc_id").cast("string").alias("doc_id"), "node", "arrived", _superblock(levels))
    proven = nodes.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "place")).applyInPandas(
        finished, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proven.withColumns({"doc_id": F.col("doc_id").cast("long"), "verified": F.col("folded_root") == F.col("root")})
