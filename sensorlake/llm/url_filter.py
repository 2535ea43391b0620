"""Judge URLs by a list of canonical URLs, most of which match nothing.

A URL has several listed forms it could match: each parent domain with each
beginning of its path.  A blocked Bloom filter of the list answers in one
memory line per form whether it can be listed at all; only forms that pass are
joined to the list itself, which removes the filter's false hits.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block has one 32-bit word for each of these odd 31-bit factors, and a key sets one bit in each.
FACTORS = (0x47B6137B, 0x44974D91, 0x0824AD5B, 0x22B7289D, 0x705495C7, 0x2DF1424B, 0x1EFC4947, 0x5C6BFB31)
BITS_PER_KEY = 16


def url_host(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, with A to Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


class BlockedBloom:
    """A Bloom filter whose bits for one key all lie in one 32-byte block."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @classmethod
    def of(cls, keys: DataFrame, most_bytes: int) -> BlockedBloom:
        """From the column `key` (64-bit hashes); blocks are put together by Spark.

        The driver gets at most `most_bytes`.  A list too long for that makes
        more false hits, never a miss.
        """
        n = max(1, min(keys.count() * BITS_PER_KEY // 256 + 1, most_bytes // 32))
        low = F.col("key").bitwiseAND(0xFFFFFFFF)
        bits = [F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright((low * f).bitwiseAND(0xFFFFFFFF), 27).cast("int"))) for f in FACTORS]
        rows = keys.groupBy(F.pmod(F.shiftright("key", 32), F.lit(n)).alias("block")).agg(*(b.alias(f"w{i}") for i, b in enumerate(bits))).toArrow()
        blocks = np.zeros((n, len(FACTORS)), np.uint32)
        if rows.num_rows:
            blocks[rows["block"].to_numpy()] = np.stack([rows[f"w{i}"].to_numpy() for i in range(len(FACTORS))], axis=1)
        return cls(blocks)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        block = self.blocks[(keys >> 32) % len(self.blocks)]
        low = keys & 0xFFFFFFFF
        found = np.ones(len(keys), bool)
        for i, f in enumerate(FACTORS):
            found &= block[:, i] >> ((low * f & 0xFFFFFFFF) >> 27).astype(np.uint32) & 1 == 1
        return found


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", filter_bytes: int = 16 << 20) -> DataFrame:
    """Every row of `pages` with host, path, rule and verdict.

    `rules` has host, path and verdict (`allow` or `block`).  A rule fits its
    host and all subdomains, if the URL's path starts with the rule's path.
    The longest fitting rule decides, `block` on a tie.  `rule` is its host and
    path together; it is null, and the verdict `default`, where no rule fits.
    A null URL or one without `://` has an empty host and path.  Columns of
    `pages` that are named like an added one are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "_url", "_best")
    listed = rules.select(F.concat("host", "path").alias("_form"), F.col("verdict").alias("_verdict"), F.length("path").alias("_length"))
    bloom = pages.sparkSession.sparkContext.broadcast(BlockedBloom.of(listed.select(F.xxhash64("_form").alias("key")), filter_bytes))
    lengths = F.array(*(F.lit(r[0]) for r in listed.select("_length").distinct().collect()))  # as many as the longest path has characters at most

    @F.pandas_udf("boolean")
    def may_be_listed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(bloom.value.may_contain(keys.to_numpy()))

    urls = pages.select(F.col(url).alias("_url")).where(F.col(url).isNotNull()).distinct()
    labels = F.split(url_host(F.col("_url")), "\\.")
    parents = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    split = urls.select("_url", F.explode(parents).alias("_parent"), url_path(F.col("_url")).alias("_path"))
    starts = F.explode(F.filter(lengths, lambda n: n <= F.length("_path")))
    forms = split.select("_url", "_parent", "_path", starts.alias("_n")).select("_url", F.concat("_parent", F.substring("_path", F.lit(1), F.col("_n"))).alias("_form"))
    hits = forms.where(may_be_listed(F.xxhash64("_form"))).join(listed, "_form")
    best = F.max(F.struct(F.length("_form"), F.col("_verdict") == "block", F.col("_form").alias("rule"), F.col("_verdict").alias("verdict")))
    # The second key makes Spark exchange the verdicts again, which lets it split a hot URL in the join.
    verdicts = hits.groupBy("_url", F.xxhash64("_url").alias("_spread")).agg(best.alias("_best")).drop("_spread")
    return pages.join(verdicts, F.col(url) == F.col("_url"), "left").select(
        *(pages[c] for c in pages.columns), url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"),
        F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
