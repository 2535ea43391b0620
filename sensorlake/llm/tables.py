"""Words, repeatable random keys, and running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a group is cut into by the leading bits of its rows' keys.
CHUNK_BITS = 12

#: The characters that separate words: space, tab, line ends, form feed.
WHITE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The runs of characters between white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def random_key(*columns: str) -> Column:
    """A non-negative number, evenly spread and the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def chunk_of(key: str) -> Column:
    """The leading bits of a random key, so that chunks follow the order of the keys."""
    return F.shiftright(F.col(key), 63 - CHUNK_BITS).cast("int")


def chunk_offsets(rows: DataFrame, groups: list[str], key: str, amount: Column) -> DataFrame:
    """Per group and chunk, what `amount` sums up to in the chunks before it (`_before`)."""
    sums = rows.groupBy(*groups, chunk_of(key).alias("_chunk")).agg(amount.alias("amount"))
    earlier = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*groups, "_chunk", F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("_before"))


def set_aside(docs: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """`docs` with other names for its columns called like one of `names`, and what restores them."""
    other = {c: f"__{i}" for i, c in enumerate(docs.columns) if c.lower() in names}
    return docs.withColumnsRenamed(other), [F.col(other.get(c, c)).alias(c) for c in docs.columns]
