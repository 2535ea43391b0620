"""Which columns of a table determine which others, nearly always.

A larger set of columns determines whatever a smaller one within it does.  So the
sets are tried from both ends: small ones that determine a column settle all larger
ones, and large ones that don't settle all smaller ones.

All sets of a round are measured by one pass.  Rows with one value of a column are dealt
to the same task, so the task sees whole groups of every set that holds this column.
There, all rows but those with each group's most frequent value of the dependent column
are exceptions.  A set whose columns all have very frequent values is not dealt that way:
its exceptions within the tasks are the least it can have.  Only where these are few
enough are the set's rows counted across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import named
from sensorlake.runtime import written

#: Candidates counted across all tasks by one pass; each row is repeated that often inside a task.
AT_ONCE = 1024
#: Rows that one task may hold; a value with more of them is not kept together.
TOGETHER = 1_000_000


def _exceptions(rows: DataFrame, candidates: list[tuple[int, int]], total: int) -> dict[int, int]:
    """For each candidate (set of columns, column), the least number of rows to remove."""
    shapes = rows.sparkSession.createDataFrame([(i, own, 1 << c) for i, (own, c) in enumerate(candidates)], "candidate int, own int, other int")
    repeated = rows.withColumn("candidate", F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1)))).join(F.broadcast(shapes), "candidate")
    # The values of a set of columns are told apart by the exclusive or of their hashes.
    of = lambda mask: reduce(Column.bitwiseXOR, (F.when(F.col(mask).bitwiseAND(1 << i) != 0, F.col(c)).otherwise(0) for i, c in enumerate(rows.columns)))
    counts = repeated.select("candidate", of("own").alias("own"), of("other").alias("other")).groupBy("candidate", "own", "other").agg(F.count("*").alias("n"))
    kept = counts.groupBy("candidate", "own").agg(F.max("n").alias("n")).groupBy("candidate").agg(F.sum("n"))
    return {candidate: total - n for candidate, n in kept.collect()}


def _most_frequent(rows: DataFrame) -> list[int]:
    """For each column, how many rows hold its most frequent value."""
    values = rows.select(F.posexplode(F.array(*rows.columns)).alias("column", "value"))
    most = dict(values.groupBy("column", "value").agg(F.count("*").alias("n")).groupBy("column").agg(F.max("n")).collect())
    return [most.get(i, 0) for i in range(len(rows.columns))]


def _exceptions_by_part(rows: DataFrame, candidates: list[tuple[int, int]], keys: list[int], total: int) -> dict[int, int]:
    """For each candidate, the sum of its exceptions within each part of the rows.

    Candidate i sees the rows dealt by column `keys[i]`, or by all columns where that is their
    number.  The sum is exact if the key is in the candidate's set, and else a lower bound.
    """
    width = len(rows.columns)
    asked: dict[int, dict[int, list[tuple[int, int]]]] = {}
    for i, ((own, c), key) in enumerate(zip(candidates, keys, strict=True)):
        asked.setdefault(key, {}).setdefault(own, []).append((i, c))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches if batch.num_rows]
        if not held:
            return
        part = np.concatenate(held, axis=1)
        found = []
        for key, sets in asked.items():
            values = part[:width, part[width] == key]
            if key < width:  # a row alone with its value is no exception to any set that holds the column
                _, group, size = np.unique(values[key], return_inverse=True, return_counts=True)
                values = values[:, size[group] > 1]
            codes = [np.unique(column, return_inverse=True)[1] for column in values]
            for own, dependents in sets.items():
                # The values of a set of columns are told apart by the exclusive or of their hashes.
                mixed = np.bitwise_xor.reduce(values[[i for i in range(width) if own >> i & 1]], axis=0)
                _, group, size = np.unique(mixed, return_inverse=True, return_counts=True)
                shared = size[group] > 1
                group = group[shared]
                for i, c in dependents:
                    pairs, n = np.unique(group * values.shape[1] + codes[c][shared], return_counts=True)
                    starts = np.flatnonzero(np.diff(pairs // max(values.shape[1], 1), prepend=-1))
                    found.append((i, int(n.sum() - np.maximum.reduceat(n, starts).sum()) if len(n) else 0))
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found, strict=True)], ["candidate", "n"])

    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total * len(asked) // TOGETHER + 1)
    copies = rows.withColumn("key", F.explode(F.array(*(F.lit(key).cast("long") for key in asked))))
    dealt = copies.repartition(parts, "key", F.get(F.array(*rows.columns, F.xxhash64(*rows.columns)), F.col("key").cast("int")))
    return dict(dealt.mapInArrow(count, "candidate long, n long").groupBy("candidate").agg(F.sum("n")).collect())


def find_dependencies(df: DataFrame, share: float = 0.01) -> DataFrame:
    """(determinant, dependent, exceptions) for every column and minimal set that determines it.

    The distinct rows count.  Nulls are equal to each other.  A set determines a column if at
    most `share` of the rows are exceptions.  `determinant` joins the set's names with commas.
    The number of sets doubles with each column; this is meant for up to about 15.
    """
    columns = sorted(df.columns)
    # Hashes skip nulls, so a value is told from null; each column hashes its values in its own way.
    values = [F.xxhash64(F.lit(i), F.coalesce(F.concat(F.lit("="), named(c).cast("string")), F.lit("-"))).alias(f"c{i}") for i, c in enumerate(columns)]
    # Passes may repeat each row many times, so also a small table is spread over all cores.
    spread = df.distinct().select(*values).repartition(df.sparkSession.sparkContext.defaultParallelism)
    rows = written(spread, "encoded-columns")
    total = rows.count()
    most = _most_frequent(rows)
    rarest = sorted((i for i in range(len(columns)) if most[i] <= TOGETHER), key=lambda i: most[i])

    # Sets are bit masks of columns.
    everything = range(1 << len(columns))
    open_sets = {c: {own for own in everything if not own >> c & 1} for c in range(len(columns))}
    found: list[tuple[int, int, int]] = []
    while any(open_sets.values()):
        ends = {c: {pick(own.bit_count() for own in sets) for pick in (min, max)} for c, sets in open_sets.items() if sets}
        candidates = [(own, c) for c, sizes in ends.items() for own in sorted(open_sets[c]) if own.bit_count() in sizes]
        keys = [next((i for i in rarest if own >> i & 1), len(columns)) for own, _ in candidates]
        exceptions = _exceptions_by_part(rows, candidates, keys, total) if total else dict.fromkeys(range(len(candidates)), 0)
        unsure = [i for i, n in exceptions.items() if keys[i] == len(columns) and n <= share * total] if total else []
        for start in range(0, len(unsure), AT_ONCE):
            part = unsure[start : start + AT_ONCE]
            exceptions |= {part[i]: n for i, n in _exceptions(rows, [candidates[i] for i in part], total).items()}
        for i, n in exceptions.items():
            own, c = candidates[i]
            if n <= share * total:
                found.append((own, c, n))
                open_sets[c] -= {other for other in open_sets[c] if other & own == own}
            else:
                open_sets[c] -= {other for other in open_sets[c] if other & own == other}
    minimal = [(own, c, n) for own, c, n in found if not any(d == c and other != own and other & own == other for other, d, _ in found)]
    named_sets = [(",".join(name for i, name in enumerate(columns) if own >> i & 1), columns[c], n) for own, c, n in minimal]
    return df.sparkSession.createDataFrame(named_sets, "determinant string, dependent string, exceptions long")
