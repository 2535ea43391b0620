"""Ranked keyword search of a whole corpus for a set of queries.

Documents are indexed in blocks; a block has one posting list per term.  Terms
are dealt to a few owners, the rarest to the first.  Queries travel in bundles
from owner to owner: at each one a bundle meets the owner's posting lists,
adds what they contribute to its documents' scores, and goes on with the
scores so far.

Rare terms come first because they decide most.  After each owner a bundle
leaves behind the documents that can no longer be among a block's best: those
that stay below the current k-th best even if every later term counted in full.
So few scores travel, and no document among the best is lost.

All scores are sums of integers, so the order of additions does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.arrow_text import mix, slice_hashes, slices, utf8
from sensorlake.runtime import written

#: A term adds less than its weight times this, however often a document has it.
FULL = 1_000_000
#: Parts of a document's length in its score, in percent: the rest is the same for all.
LENGTH_SHARE = 90
#: Query terms that are sent to the tasks to keep only their posting lists; with more, all are kept.
SENT_TERMS = 1 << 20

#: Bytes of terms: ASCII letters and digits and all of non-ASCII characters; A-Z count as a-z.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_INSIDE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the number of the text that each stands in."""
    data, offsets = utf8(texts)
    # A zero byte after each text keeps its last term from the next one's first.
    apart = np.insert(data, offsets[1:], 0)
    inside = np.zeros(len(apart) + 2, np.int8)
    inside[1:-1] = _INSIDE[apart]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    hashes = slice_hashes(_LOWER[apart], starts, ends, _CODES.__getitem__)
    return hashes.view(np.int64), np.searchsorted(offsets[1:] + np.arange(len(texts)), starts)


def _query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, term) for every distinct term of every query."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, owner = term_hashes(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(owner)), pa.array(terms)], ["item_id", "term"])

    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), "text")
    return rows.mapInArrow(cut, "item_id long, term long").distinct()


INDEX = "block long, term long, docs array<int>, counts array<int>, doc_ids array<long>"


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def _index(docs: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """Posting lists: a term with the places of its documents in the block, and how often each has it.

    One row a block has no term.  It holds the doc_ids of all places and their numbers of terms.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                terms, doc = term_hashes(part["text"])
                lengths = np.bincount(doc, minlength=n).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int32())), _lists(lengths, np.array([0, n])), pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), part["doc_id"])],
                    ["block", "term", "docs", "counts", "doc_ids"],
                )
                if wanted is not None:
                    kept = np.isin(terms, wanted)
                    terms, doc = terms[kept], doc[kept]
                order = np.lexsort((doc, terms))
                terms, doc = terms[order], doc[order]
                new_term = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
                postings = np.flatnonzero(new_term | np.append(True, doc[1:] != doc[:-1])[: len(terms)])
                counts = np.diff(np.append(postings, len(terms))).astype(np.int32)
                edges = np.append(np.flatnonzero(new_term[postings]), len(postings))
                lists = len(edges) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(lists, block)), pa.array(terms[postings[edges[:-1]]]), _lists(doc[postings].astype(np.int32), edges), _lists(counts, edges), pa.nulls(lists, pa.list_(pa.int64()))],
                    ["block", "term", "docs", "counts", "doc_ids"],
                )
                block += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, INDEX)


STATE = "bundle int, block long, items array<long>, later array<array<long>>, doc_ids array<long>, lengths array<int>, pairs array<int>, scores array<long>"


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, bundle: int = 128, shares: tuple[float, ...] = (1 / 32, 1 / 8)) -> DataFrame:
    """The `k` best documents for every query: item_id, rank (from 1), doc_id and score.

    `docs` has doc_id and text, `queries` item_id and text.  Terms are runs of ASCII letters
    and digits and of non-ASCII characters; only A-Z are lower-cased.  A document's score sums
    weight * tf / (tf + 0.008 * m) over the query's distinct terms, in whole numbers: weight
    falls with the documents that hold the term, tf is how often this one does, and m is 100
    for a document of average length.  Only scores above 0 count; equal ones are ranked by doc_id.

    Null and empty texts have no terms.  Rows with equal item_id are one query; those without are
    left out.  Documents that share a doc_id are ranked apart, and ones without doc_id have a null one.

    Bundles of about `bundle` queries pass one owner of terms after another.  An owner holds the terms
    that at most its share (in `shares`) of all documents have, the last one the others.
    """
    sought = written(_query_terms(queries.where("item_id IS NOT NULL")), "query-terms")
    few = sought.select("term").distinct().limit(SENT_TERMS + 1).toArrow()["term"].to_numpy()
    index = written(_index(docs, few if len(few) <= SENT_TERMS else None), "posting-lists")

    blocks = index.where("term IS NULL").select("block", "doc_ids", F.col("counts").alias("lengths"))
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    filled, length = blocks.agg(F.coalesce(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.lit(0)), F.coalesce(F.sum(total), F.lit(0))).first()

    held = index.where("term IS NOT NULL").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * filled + 2) / (2 * F.col("df") + 1)))
    owner = reduce(lambda a, b: a + b, [(F.col("df") > share * filled).cast("int") for share in shares], F.lit(0))
    bundles = max(1, -(-sought.select("item_id").distinct().count() // bundle))
    terms = written(
        sought.join(held, "term").select(F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle"), "item_id", "term", weight.alias("weight"), owner.alias("owner")), "weighed-terms"
    )

    owners = range(len(shares) + 1)
    items = terms.groupBy("bundle", "item_id").agg(F.array(*(F.sum(F.when(F.col("owner") > o, F.col("weight") * FULL).otherwise(0)) for o in owners)).alias("later"))
    items = items.groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("item_id", "later"))).alias("i"))
    items = written(items.select("bundle", F.col("i.item_id").alias("items"), F.col("i.later").alias("later")), "query-bundles")
    lists = terms.groupBy("bundle", "owner", "term", "weight").agg(F.collect_list("item_id").alias("sought_by")).join(index, "term")
    none = F.array()
    state = lists.select("bundle", "block").distinct().join(blocks, "block").join(items, "bundle").select(
        "bundle", "block", "items", "later", "doc_ids", "lengths", none.cast("array<int>").alias("pairs"), none.cast("array<long>").alias("scores")
    )

    def adding(owner: int):
        def add(bundle: pa.Table, lists: pa.Table) -> pa.Table:
            values = {c: bundle[c].combine_chunks().flatten() for c in ("items", "doc_ids", "lengths", "pairs", "scores")}
            wanted, lengths = values["items"].to_numpy(), values["lengths"].to_numpy().astype(np.int64)
            later = np.array(bundle["later"][0].as_py(), np.int64)[:, owner]
            scores = np.zeros((len(wanted), len(lengths)), np.int64)
            scores.flat[values["pairs"].to_numpy()] = values["scores"].to_numpy()
            m = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * filled // max(length, 1)
            for weight, by, places, tf in zip(*(lists[c] for c in ("weight", "sought_by", "docs", "counts"))):
                places, tf = places.values.to_numpy(), tf.values.to_numpy().astype(np.int64)
                rows = np.searchsorted(wanted, by.values.to_numpy())
                scores[np.ix_(rows, places)] += weight.as_py() * (1000 * FULL * tf // (1000 * tf + 8 * m[places]))
            best = np.partition(scores, -k, axis=1)[:, -k] if len(lengths) > k else np.zeros(len(wanted), np.int64)
            pairs = np.flatnonzero((scores > 0) & (scores + later[:, None] >= best[:, None]))
            return bundle.set_column(6, "pairs", _lists(pairs.astype(np.int32), np.array([0, len(pairs)]))).set_column(7, "scores", _lists(scores.flat[pairs], np.array([0, len(pairs)])))

        return add

    for number in owners:
        own = lists.where(F.col("owner") == number).select(F.col("bundle").alias("to"), F.col("block").alias("at"), "weight", "sought_by", "docs", "counts")
        state = state.groupBy("bundle", "block").cogroup(own.groupBy("to", "at")).applyInArrow(adding(number), STATE)

    found = state.select("items", "doc_ids", F.explode(F.arrays_zip("pairs", "scores")).alias("p"))
    width = F.size("doc_ids")
    found = found.select(
        F.get("items", F.floor(F.col("p.pairs") / width).cast("int")).alias("item_id"), F.get("doc_ids", F.col("p.pairs") % width).alias("doc_id"), F.col("p.scores").alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
