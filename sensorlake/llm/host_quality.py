"""Quality rules that judge hosts as well as single documents.

A host whose documents mostly break rules is unlikely to hold good ones.  The
share of failing documents per host is drawn towards the share over all hosts
by a beta prior fitted to the hosts themselves, so a host with three documents
is not condemned for two bad ones, while a host with many is taken at its word.
A host is never rejected for what others do: its own share must be too high as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import WHITE, words
from sensorlake.runtime import written

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, given each window's hash.

    Equal hashes are neighbours once sorted.  Of two windows that overlap, the
    first counts only the words before the second.
    """
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    return F.aggregate(
        F.array(ordered), F.lit(0).cast("long"),
        lambda _, rows: F.aggregate(
            F.array(F.array_sort(F.transform(F.filter(rows, lambda r, k: same(F.get(rows, k - 1), r) | same(F.get(rows, k + 1), r)), lambda r: r["i"]))),
            F.lit(0).cast("long"),
            lambda _, at: F.aggregate(
                F.transform(at, lambda a, k: F.least(F.coalesce(F.get(at, k + 1) - a, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0).cast("long"), lambda total, n: total + n,
            ),
        ),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every column of `docs` but the text, and what the rules look at.

    Words are runs of characters between white space.  n_words counts them,
    word_chars their code points, n_symbols the characters of `#*$%&|<>`,
    n_dup_lines the lines with a word that equal an earlier line,
    n_repeat_words the words inside any five-word window that occurs twice or
    more, and n_lines the lines with a word.  A null or empty text has 0 of each.  Columns of `docs` that are named
    like one of these are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "_text", "_windows")
    body = F.coalesce(F.col(text), F.lit(""))
    rest = [c for c in docs.columns if c != text]
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    parts = docs.select(
        *rest, F.struct(
            words(body).alias("words"), lines.alias("lines"),
            F.length(F.translate(body, WHITE, "")).alias("word_chars"),
            (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).alias("n_symbols"),
        ).alias("_text"),
    )
    n = F.size("_text.words")
    hashes = F.transform(
        F.when(n >= WINDOW, F.sequence(F.lit(0), n - WINDOW)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*(F.get(F.col("_text.words"), i + k) for k in range(WINDOW))),
    )
    hashed = parts.select(*rest, "_text", hashes.alias("_windows"))
    repeats = F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), 0).otherwise(_repeated_words(F.col("_windows")))
    return hashed.select(
        *rest, n.cast("long").alias("n_words"), F.col("_text.word_chars").cast("long").alias("word_chars"), F.col("_text.n_symbols").cast("long").alias("n_symbols"),
        (F.size("_text.lines") - F.size(F.array_distinct("_text.lines"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"), F.size("_text.lines").cast("long").alias("n_lines"),
    )


def judge(docs: DataFrame, host: str = "source", text: str = "text", most_failing: float = 0.5) -> DataFrame:
    """`measure(docs)` with the verdict on each document and its host.

    `base_failed`: fewer than 10 words, or over 20 % of them in repeated
    windows.  `rule_failed`: that, or over 10 % as many symbols as words, or a
    mean word length outside 2 to 20, or over 30 % of the lines repeated.
    `host_rate` is the host's shrunk share of documents with rule_failed; the
    host is rejected if that and its plain share are above `most_failing`.  `kept` is true for documents that
    pass the base rules on a host that is not rejected.  Documents without a
    host are judged on their own and have no host_rate.
    """
    docs = docs.drop("host_rate", "kept", "_host", "_rejected")
    n = F.col("n_words")
    base = (n < 10) | (100 * F.col("n_repeat_words") > 20 * n)
    rules = base | (10 * F.col("n_symbols") > n) | (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
    measured = written(measure(docs, text).withColumns({"base_failed": base, "rule_failed": rules}), "document-rules")

    # Grouping by a second key makes Spark exchange the sums again for the join, and so lets it split a hot host there.
    hosts = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_host"), F.xxhash64(host).alias("_spread")).agg(
        F.count("*").alias("_n"), F.count_if("rule_failed").alias("_failed")
    )
    mean = F.sum("_failed") / F.sum("_n")
    prior = hosts.agg(mean.alias("mean"), (F.sum(F.col("_failed") * F.col("_failed") / F.col("_n")) / F.sum("_n") - mean * mean).alias("variance"), (F.count("*") / F.sum("_n")).alias("per_document")).first()
    alpha, beta = beta_prior(prior["mean"], prior["variance"], prior["per_document"])
    rate = (F.col("_failed") + alpha) / (F.col("_n") + alpha + beta)
    rates = hosts.select("_host", rate.alias("host_rate"), (F.least(rate, F.col("_failed") / F.col("_n")) > most_failing).alias("_rejected"))
    judged = measured.join(rates, F.col(host) == F.col("_host"), "left").drop("_host")
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("_rejected", F.lit(False))).drop("_rejected")


def beta_prior(mean: float | None, variance: float | None, hosts_per_document: float | None) -> tuple[float, float]:
    """The beta distribution whose moments are those of the hosts' true rates.

    `variance` is that of the observed rates, weighted by documents; what
    chance alone adds to it is taken off.  The prior weighs between 1 document
    and a million.  Without hosts it is flat.
    """
    if mean is None:
        return 1.0, 1.0
    spread = mean * (1 - mean)
    true = variance - spread * hosts_per_document
    weight = min(max(spread / true - 1, 1.0), 1e6) if true > 0 else 1e6
    return mean * weight, (1 - mean) * weight
