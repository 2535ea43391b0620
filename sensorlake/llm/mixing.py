"""Mix sources of documents to target weights.

Every document gets a random but repeatable place within its source.  A source
gives whole rounds of its documents while its target allows, and then documents
in that order up to the exact number of words that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import chunk_of, chunk_offsets, random_key, set_aside, words
from sensorlake.runtime import written

WEIGHTS = (3, 1, 2)
ADDED = ("size", "source_size", "target", "taken")
OWN = ("_group", "_key", "_chunk", "_before")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How much each source should give, from one row of source and source_size each.

    Sources in code-point order, null last, get `weights` in turn.  The mix
    holds `share` times all sizes, dealt out by weight.  No source gives over
    `most` times its size; what it cannot give goes to the others by weight.

    With a common level L, each source gives least(cap, weight * L).  Taking
    the sources with the lowest caps per weight as full gives one candidate for
    L each; the right one is the greatest.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)
    rows = sizes.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumns({"full": full, "rest": rest, "total": share * F.sum("source_size").over(everything)})
    level = F.max((F.col("total") - F.col("full")) / F.col("rest")).over(everything)
    return rows.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, whole_documents: bool = False) -> DataFrame:
    """Every row of `docs` with what the mix takes of it.

    Adds size (words of the text; null has none), source_size and target of
    its source, and `taken`, the words taken with repeats.  A document is
    taken taken / size times; at most one a source is taken in part.  With
    `whole_documents` that one is taken once more if over half of it fits, else not.
    Rows that are equal in doc_id and text are taken alike in any order.
    Columns of `docs` that are named like an added one are replaced.
    """
    docs = docs.drop(*ADDED, *OWN)
    group = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    rows = docs.withColumns({"size": F.size(words(F.col("text"))).cast("long"), "_group": group, "_key": random_key("doc_id", "text")})
    keys = written(rows.select("source", "_group", "_key", "size"), "mix-keys")
    sizes = keys.groupBy("source", "_group").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, share, most).withColumn("_group", group).drop("source")
    offsets = chunk_offsets(keys, ["_group"], "_key", F.sum("size")).join(targets, "_group")

    within = Window.partitionBy("_group", "_chunk").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_chunk", chunk_of("_key")).join(offsets, ["_group", "_chunk"])
    before = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.floor(F.col("target")) - rounds * F.col("source_size")
    part = F.greatest(F.least(left - before, F.col("size")), F.lit(0))
    if whole_documents:
        part = F.when(2 * part > F.col("size"), F.col("size")).otherwise(0)
    placed = placed.withColumn("taken", (rounds * F.col("size") + part).cast("long"))
    return placed.select(*docs.columns, *ADDED)


def repeat_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """`docs` with each row as often as the mix takes it, whole.

    A document without words has no weight in the mix; it stays once.
    """
    plain, columns = set_aside(docs, ADDED + OWN)
    times = F.when(F.col("size") > 0, (F.col("taken") / F.col("size")).cast("int")).otherwise(1)
    repeated = mix(plain, share, most, whole_documents=True).withColumn("_time", F.explode(F.array_repeat(F.lit(0), times)))
    return repeated.select(columns)
