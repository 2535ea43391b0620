"""Nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors get a codebook of their own.  A pair of centroids is
a cell, so 64 centroids a half already make 4,096 cells.  A query visits the
cells in order of how near their centroids are, kept in a heap, and its vector
is compared with the entries of the visited cells only.

When to stop depends on the data.  The index keeps the vectors it was fitted on.
A query finds the nearest of these, looks up how near their cells are, and
visits all cells up to the level that holds nearly all of them.  Where vectors
form clusters this takes few cells; with evenly spread ones, about half of all.

Entries lie in blocks of neighbouring cells, and a large cell is spread over
several blocks.  A query is sent once to each block that it visits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.runtime import written

#: Most bytes of vectors that the codebooks are fitted on.
SAMPLE_BYTES = 32 << 20
#: Scores compared at once in a task.
COMPARED = 1 << 20


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, one per row."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1 if len(column) else 1)


def _centroids(points: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """A codebook by k-means, started from evenly spaced points."""
    found = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].astype(np.float64)
    for _ in range(steps):
        own = _nearest(points, found)
        sizes = np.bincount(own, minlength=len(found))
        sums = np.stack([np.bincount(own, column, len(found)) for column in points.T], axis=1)
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


class MultiIndex:
    """Two codebooks, and the sample they were fitted on."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.half = -(-sample.shape[1] // 2)
        self.books = _centroids(sample[:, : self.half], centroids), _centroids(sample[:, self.half :], centroids)
        self.sample, self.sample_cells = sample, self.cells(sample)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector: its place in the first codebook times the second's size, plus that in the second."""
        first, second = self.books
        return _nearest(vectors[:, : self.half], first) * len(second) + _nearest(vectors[:, self.half :], second)

    def visits(self, queries: np.ndarray, k: int, near: int, missed: float) -> Iterator[tuple[list[int], float]]:
        """The cells that each query visits, nearest first, and a score that k others in these cells reach.

        All cells at least as near are visited as those of the `near` nearest vectors
        of the sample, but for the share `missed` of these.  A smaller sample counts in full.
        """
        first, second = self.books
        to_first, to_second = queries[:, : self.half] @ first.T, queries[:, self.half :] @ second.T
        scores = queries @ self.sample.T
        if near >= len(self.sample):
            near, missed = len(self.sample), 0
        best = np.argpartition(-scores, near - 1, axis=1)[:, :near]
        a, b = np.divmod(self.sample_cells[best], len(second))
        cells = np.take_along_axis(to_first, a, 1) + np.take_along_axis(to_second, b, 1)
        levels = np.quantile(cells, missed, axis=1, method="lower")
        # Only vectors in visited cells will be found, and one of k + 1 may be the query itself.
        found = np.where(cells >= levels[:, None], np.take_along_axis(scores, best, 1), -np.inf)
        reached = np.partition(found, -k - 1, axis=1)[:, -k - 1].tolist() if near > k else [-np.inf] * len(queries)
        for x, y, level, least in zip(to_first, to_second, levels.tolist(), reached):
            yield self._traverse(x, y, level - 1e-9), least

    @staticmethod
    def _traverse(to_first: np.ndarray, to_second: np.ndarray, level: float) -> list[int]:
        """Pairs of centroids by falling sum, as long as it is at least `level`."""
        rows, columns = np.argsort(-to_first), np.argsort(-to_second)
        x, y = (-to_first[rows]).tolist(), (-to_second[columns]).tolist()
        starts, columns, width = (rows * len(columns)).tolist(), columns.tolist(), len(columns)
        found, heap = [], [(x[0] + y[0], 0, 0)]
        while heap and heap[0][0] <= -level:
            _, i, j = heap[0]
            found.append(starts[i] + columns[j])
            if j + 1 < width:
                heapq.heapreplace(heap, (x[i] + y[j + 1], i, j + 1))
            else:
                heapq.heappop(heap)
            if j == 0 and i + 1 < len(x):
                heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
        return found


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: all components are finite, and not all of them 0."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda v: v != 0)


def _best(scores: np.ndarray, queries: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best entries; equal scores go to the least id."""
    order = np.lexsort((ids, -scores, queries))
    sorted_queries = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k]


def _compare(queries: np.ndarray, own: np.ndarray, least: np.ndarray, entries: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, entry, score) of the k nearest entries of every query but itself, if they score at least `least`."""
    found = []
    step, rows = max(1, COMPARED // len(entries)), max(1, COMPARED // entries.shape[1])
    for start in range(0, len(queries), step):
        scores = queries[start : start + step] @ entries.T
        # Matrix products may differ in the last digits, so scores are worked out again, all in one way.
        q, e = np.nonzero(scores >= least[start : start + step, None] - 1e-9 * np.abs(scores).max())
        q += start
        other = own[q] != ids[e]
        q, e = q[other], e[other]
        exact = np.concatenate([np.empty(0), *((queries[q[i : i + rows]] * entries[e[i : i + rows]]).sum(axis=1) for i in range(0, len(q), rows))])
        kept = _best(exact, q, ids[e], k)
        found.append((q[kept], e[kept], exact[kept]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, centroids: int = 64, sample: int = 8_192, near: int = 32, missed: float = 0.08,
    block: int = 16_384, query_block: int = 8_192,
) -> DataFrame:
    """The `k` entries with the largest inner product for each query: query_id, rank, vec_id, score.

    `vectors` has vec_id and embedding; all its rows are entries, and those where `queries` is true
    are queries too.  A query is not its own neighbour.  Equal scores are ranked by vec_id.

    Vectors take no part if they are null, empty or zero, hold a null or non-finite component, or are
    shorter than the longest one.  Rows without vec_id take no part either.  Of rows that share a
    vec_id, the one with the least vector counts.

    The codebooks are fitted on at most `sample` vectors, drawn by a hash of vec_id.  `near` and
    `missed` set how many cells are visited (see `MultiIndex.visits`), `block` and `query_block` how
    many entries and queries meet in a task at most.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable("vector"))
    longest, count, asking = rows.agg(F.max(F.size("vector")), F.count("*"), F.count_if("asks")).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not asking:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = written(rows.where(F.size("vector") == longest).groupBy("vec_id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")), "vectors")
    taken = min(sample, max(centroids, SAMPLE_BYTES // (8 * longest)))
    drawn = rows.select("vector", "vec_id").orderBy(F.xxhash64("vec_id")).limit(taken).select("vector").toArrow()["vector"].combine_chunks()
    index = vectors.sparkSession.sparkContext.broadcast(MultiIndex(matrix(drawn), centroids))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(index.value.cells(matrix(batch["vector"]))))

    entries = written(rows.mapInArrow(placed, "vec_id long, vector array<double>, asks boolean, cell long"), "vector-cells")

    # There are at most centroids x centroids cells. Those that share a block follow each other.
    sizes = dict(entries.groupBy("cell").count().collect())
    first_block, parts, filled, number = {}, {}, 0, 0
    for cell in sorted(sizes):
        if filled and filled + sizes[cell] > block:
            filled, number = 0, number + 1
        first_block[cell], parts[cell] = number, -(-sizes[cell] // block)
        filled += sizes[cell]
        if parts[cell] > 1:
            filled, number = 0, number + parts[cell]
    query_parts = -(-asking // query_block)

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch, at, cells, blocks, reached = whole.slice(start, 256), [], [], [], []
                for i, (found, least) in enumerate(index.value.visits(matrix(batch["vector"]), k, near, missed)):
                    by_block: dict[int, list[int]] = {}
                    for cell in found:
                        for part in range(parts.get(cell, 0)):
                            by_block.setdefault(first_block[cell] + part, []).append(cell)
                    at += [i] * len(by_block)
                    reached += [least] * len(by_block)
                    blocks += by_block.keys()
                    cells += by_block.values()
                sent = batch.select(["vec_id", "vector"]).take(pa.array(at, pa.int64()))
                for name, values, kind in (("least", reached, pa.float64()), ("block", blocks, pa.int32()), ("cells", cells, pa.list_(pa.int32()))):
                    sent = sent.append_column(name, pa.array(values, kind))
                yield sent

    asked = entries.where("asks").select("vec_id", "vector").mapInArrow(visited, "vec_id long, vector array<double>, least double, block int, cells array<int>")
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)))
    layout = vectors.sparkSession.createDataFrame([(c, first_block[c], parts[c]) for c in sizes], "cell long, first int, parts int")
    spread = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int")
    held = entries.join(F.broadcast(layout), "cell").select(
        F.col("vec_id").alias("entry"), F.col("vector").alias("entry_vector"), "cell", spread.alias("at"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))).alias("to")
    )

    def compared(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if asked.num_rows and held.num_rows:
            held = held.sort_by([("cell", "ascending"), ("entry", "ascending")]).combine_chunks()
            ids, cells, vectors = held["entry"].to_numpy(), held["cell"].to_numpy(), matrix(held["entry_vector"].combine_chunks())
            own, least, asking = asked["vec_id"].to_numpy(), asked["least"].to_numpy(), matrix(asked["vector"].combine_chunks())
            visits = asked["cells"].combine_chunks()
            visited, visitor = visits.flatten().to_numpy(), np.repeat(np.arange(len(own)), np.diff(visits.offsets.to_numpy()))
            order = np.argsort(visited, kind="stable")
            visited, visitor = visited[order], visitor[order]
            for cell in np.unique(cells):
                a, b = np.searchsorted(cells, [cell, cell + 1])
                who = visitor[slice(*np.searchsorted(visited, [cell, cell + 1]))]
                if len(who):
                    q, e, score = _compare(asking[who], own[who], least[who], vectors[a:b], ids[a:b], k)
                    found.append((who[q], a + e, score))
            q, e, score = (np.concatenate(part) for part in zip(*found))
            kept = _best(score, q, ids[e], k)
            found = [(own[q[kept]], ids[e[kept]], score[kept])]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found[0]))))

    pairs = asked.groupBy("block", "part").cogroup(held.groupBy("at", "to")).applyInArrow(compared, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
