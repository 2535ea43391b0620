"""Toxicity scores of whole texts from a small convolutional network.

Words are hashed to embeddings.  Filters one, two and three words wide slide
over the text, each keeps its strongest response anywhere in it, and a logistic
unit weighs these.  So a single toxic phrase counts the same in a short text
and in a very long one.  The network is trained in numpy on a bounded sample;
Spark scores the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrow_text import slices, word_hashes
from sensorlake.llm.tables import random_key

BUCKETS = 1 << 19  # the bucket after the last stands for no word
WIDTHS = (1, 2, 3)
FILTERS = 3
SIZE = 8
#: The score from which a text is called toxic.
CUT = 0.3
#: Logits are counted in bins up to this distance from 0, and so many to a unit.
FARTHEST, PER_UNIT = 30, 20
#: Documents of all languages that count towards the cut of each.
PRIOR = 100


def buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's word buckets followed by one for no word, and the offsets by text."""
    hashes, offsets = word_hashes(column)
    return np.insert((hashes % np.uint64(BUCKETS)).astype(np.int32), offsets[1:], BUCKETS), offsets + np.arange(len(offsets))


class Network(NamedTuple):
    """`tables[width][place]` has each bucket's share in the responses of that width's filters."""

    tables: list[list[np.ndarray]]
    weights: np.ndarray
    bias: float

    def logits(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pooled = [np.maximum.reduceat(_responses(words, t), offsets[:-1], axis=0) for t in self.tables]
        return np.concatenate(pooled, axis=1) @ self.weights + self.bias


class Classifier(NamedTuple):
    """A network whose scores cross `CUT` where toxic texts begin, and where they do by language."""

    network: Network
    middle: float
    by_language: dict[str, float]

    def scores(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        z = self.network.logits(words, offsets) - self.middle + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _responses(words: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Sum of the tables' rows for the words from each place on; past the end there is no word."""
    total = tables[0][words]
    for place, table in enumerate(tables[1:], 1):
        total[:-place] += table[words[place:]]
        total[-place:] += table[BUCKETS]
    return total


def _log_odds(words: np.ndarray, owner: np.ndarray, toxic: np.ndarray, prior: float = 4.0) -> np.ndarray:
    """How much more often a bucket's words stand in toxic texts; rare words are drawn to 0."""
    order = np.lexsort((words, owner))
    text, word = owner[order], words[order]
    once = np.append(True, (text[1:] != text[:-1]) | (word[1:] != word[:-1]))
    text, word = text[once], word[once]
    share = toxic.mean()
    hits = np.bincount(word, toxic[text], BUCKETS + 1)
    n = np.bincount(word, minlength=BUCKETS + 1)
    rate = (hits + prior * share) / (n + prior)
    odds = np.log(rate / (1 - rate)) - np.log(share / (1 - share))
    odds[BUCKETS] = 0
    return odds


def train(words: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, steps: int = 240, rate: float = 0.2, seed: int = 7) -> Network:
    """Fit embeddings, filters and the logistic unit by stochastic gradient descent.

    Embeddings start from each word's log odds of toxicity in one place and
    small random numbers in the others.  Only the words that gave a filter its
    strongest response get a gradient.  There are about `steps` batches of 128
    texts, whatever the number of texts.
    """
    random = np.random.default_rng(seed)
    n = len(toxic)
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    embeddings = random.normal(0, 0.05, (BUCKETS + 1, SIZE)).astype(np.float32)
    embeddings[:, 0] = _log_odds(words, owner, toxic)
    embeddings[BUCKETS] = 0
    filters = [random.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] += 1 / len(f)
    weights, bias = np.full(len(WIDTHS) * FILTERS, 1 / (len(WIDTHS) * FILTERS)), float(np.log(toxic.mean() / (1 - toxic.mean())))
    caches = [np.full_like(f, 0.1) for f in filters]
    cache_words, cache_unit = np.full(BUCKETS + 1, 0.1, np.float32), np.full(len(weights) + 1, 0.1)

    n_batches = max(1, n // 128)
    for _ in range(-(-steps // n_batches)):
        for batch in np.array_split(random.permutation(n), n_batches):
            part = np.concatenate([words[offsets[i] : offsets[i + 1]] for i in batch])
            starts = np.concatenate([[0], np.cumsum(np.diff(offsets)[batch])])
            pooled, winners = [], []
            for f in filters:
                found = _responses(part, [embeddings @ g for g in f]) if len(part) > BUCKETS else _direct(part, embeddings, f)
                best = np.maximum.reduceat(found, starts[:-1], axis=0)
                at, column = np.nonzero(found == np.repeat(best, np.diff(starts), axis=0))
                first = np.full(best.shape, len(part), np.int64)
                np.minimum.at(first, (np.searchsorted(starts, at, "right") - 1, column), at)
                pooled.append(best)
                winners.append(first)
            pooled = np.concatenate(pooled, axis=1)
            error = (1 / (1 + np.exp(-np.clip(pooled @ weights + bias, -30, 30))) - toxic[batch]) / len(batch)
            down = error[:, None] * weights
            step = np.append(pooled.T @ error, error.sum())
            cache_unit += step**2
            step = rate * step / np.sqrt(cache_unit)
            for i, (f, cache, first) in enumerate(zip(filters, caches, winners)):
                g = down[:, i * FILTERS : (i + 1) * FILTERS]
                for place in range(len(f)):
                    word = np.append(part, [BUCKETS] * (len(f) + 1))[first + place]
                    change = np.einsum("bf,bfs->sf", g, embeddings[word])
                    cache[place] += change**2
                    back = g[:, :, None] * f[place].T
                    np.add.at(cache_words, word, (back**2).sum(axis=2))
                    np.subtract.at(embeddings, word, (rate * back / np.sqrt(cache_words[word])[:, :, None]).astype(np.float32))
                    f[place] -= (rate * change / np.sqrt(cache[place])).astype(np.float32)
            embeddings[BUCKETS] = 0
            weights, bias = weights - step[:-1], bias - step[-1]
    return Network([[embeddings @ g for g in f] for f in filters], weights, bias)


def _direct(part: np.ndarray, embeddings: np.ndarray, f: np.ndarray) -> np.ndarray:
    """`_responses` without a table of all buckets, for few words."""
    padded = np.concatenate([embeddings[part], np.zeros((len(f), SIZE), np.float32)])
    return sum(padded[place : place + len(part)] @ g for place, g in enumerate(f))


def bins(logits: np.ndarray) -> np.ndarray:
    """Numbers of the logits' bins, from 0 on, `PER_UNIT` of them in each unit."""
    return np.floor((np.clip(logits, -FARTHEST, FARTHEST) + FARTHEST) * PER_UNIT).astype(np.int32)


def best_cut(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that cuts off the bins with the highest F1 score, halfway to the next text below."""
    hits, called = (np.cumsum(n[::-1])[::-1] for n in (toxic, clean + toxic))
    f1 = hits / np.maximum(called + hits[0], 1e-9)
    equal = np.flatnonzero(called == called[np.flatnonzero(f1 == f1.max())[-1]])
    return float(equal.mean() / PER_UNIT - FARTHEST)


def fit(docs: DataFrame, labels: DataFrame, most_documents: int = 6_000) -> Classifier:
    """Train on `docs` (doc_id, text, lang) with `labels` (doc_id, toxic).

    The network is trained on at most about `most_documents` labelled documents,
    half of them toxic, and four fifths of either kind.  They are chosen by a hash
    of their doc_id, so the list can be sent to all tasks; the driver gets the
    numbers of their words.  All other labelled documents are scored to find the
    cuts: one over all, and one for each language.  There each kind weighs as much
    as it has labels, so the sample's share of toxic texts does not matter.  A
    language's cut also counts `PRIOR` documents spread like those of all
    languages, so that few labels move it little.  Rows with a null label are
    ignored.  Only without labels of both kinds every score is the same, below `CUT`.
    """
    labelled = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("boolean").alias("toxic"), random_key("doc_id").alias("key"))
    known = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    kinds = {r.toxic: r for r in known.groupBy("toxic").agg(F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most")).collect()}
    if len(kinds) < 2:
        flat = Network([[np.zeros((BUCKETS + 1, FILTERS), np.float32)] * w for w in WIDTHS], np.zeros(len(WIDTHS) * FILTERS), 0.0)
        return Classifier(flat, 1.0, {})
    # The least key of a kind is always trained on and the greatest never, unless it is the only one.
    last = {kind: max(r.least, min(r.most - 1, int(min(0.8, most_documents / 2 / r.n) * 2**63))) for kind, r in kinds.items()}
    trained = F.col("key") <= F.when(F.col("toxic"), last[True]).otherwise(last[False])
    only = F.col("toxic").isin([kind for kind, r in kinds.items() if r.least == r.most])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, offsets = buckets(part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], pa.ListArray.from_arrays(offsets.astype(np.int32), words)], ["doc_id", "toxic", "words"])

    rows = docs.select("doc_id", "text").join(F.broadcast(known.where(trained)), "doc_id").select("doc_id", F.col("toxic").cast("double").alias("toxic"), "text")
    sample = rows.mapInArrow(numbered, "doc_id long, toxic double, words array<int>").toArrow().combine_chunks().sort_by("doc_id")
    toxic = sample["toxic"].to_numpy()
    lists = sample["words"].combine_chunks()
    network = train(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), toxic)

    found = _count_by_bin(docs, labelled.where(~trained | only), network)
    everywhere = _by_bin(found)
    weights = np.array([[kinds[False].n], [kinds[True].n]]) / everywhere.sum(axis=1, keepdims=True)
    everywhere = everywhere * weights
    middle = best_cut(*everywhere)
    by_language = {}
    for language in pc.unique(found["lang"].drop_null()).to_pylist():
        own = _by_bin(found.filter(pc.equal(found["lang"], language))) * weights
        z = best_cut(*(own + everywhere * (PRIOR / everywhere.sum()))) - middle + np.log(CUT / (1 - CUT))
        by_language[language] = float(1 / (1 + np.exp(-z)))
    return Classifier(network, middle, by_language)


def _count_by_bin(docs: DataFrame, labelled: DataFrame, network: Network) -> pa.Table:
    """How many clean and toxic documents of `labelled` each language has in each bin of logits.

    Texts are scored where they are read; only their bins are joined with the labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], pa.array(bins(shared.value.logits(*buckets(part["text"]))))], ["doc_id", "lang", "bin"])

    placed = docs.where("doc_id is not null").select("doc_id", "lang", "text").mapInArrow(binned, "doc_id long, lang string, bin int").join(labelled, "doc_id")
    found = placed.groupBy("lang", "bin").agg(F.count_if(~F.col("toxic")).alias("clean"), F.count_if("toxic").alias("toxic")).toArrow()
    shared.destroy()
    return found


def _by_bin(found: pa.Table) -> np.ndarray:
    """Clean and toxic documents of all bins, in two rows."""
    return np.stack([np.bincount(found["bin"].to_numpy(), found[kind].to_numpy(), 2 * FARTHEST * PER_UNIT + 1) for kind in ("clean", "toxic")])


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """(doc_id, lang, score, toxic) for every row of `docs`.

    `score` depends on the text alone.  `toxic` holds where it reaches the cut of
    the document's language, or `CUT` for other languages.  A null text is
    scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)  # its size is fixed by BUCKETS

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                scores = shared.value.scores(*buckets(part["text"]))
                cuts = np.array([shared.value.by_language.get(x, CUT) for x in part["lang"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], pa.array(scores), pa.array(scores >= cuts)], ["doc_id", "lang", "score", "toxic"])

    return docs.select("doc_id", "lang", "text").mapInArrow(scored, "doc_id long, lang string, score double, toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without those that a classifier trained on `labels` calls toxic; rows without doc_id stay."""
    toxic = score(docs, fit(docs, labels)).where("toxic").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
