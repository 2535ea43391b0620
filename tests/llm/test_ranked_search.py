"""Ranked search against a plain version that scores every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from sensorlake.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    counts = [(d, Counter(terms(t))) for d, t in docs]
    N, L = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in queries:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    found = []
    for item, own in wanted.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * N // L if L else 0
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("bundle, shares", [(128, (1 / 32, 1 / 8)), (3, (0.1, 0.2, 0.5)), (5, ())])
def test_matches_plain_ranking(spark, bundle, shares):
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("Wort", "été", "ÉTÉ", "x1", "the") for b in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: "".join(w + draw.choice([" ", ", ", "\n", "_"]) for w in draw.choices(words, weights, k=n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(900)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "wort0 " * 30_000), (None, "Wort0 x10 the3"), *((2000 + i, docs[5][1]) for i in range(30)), docs[7], docs[7]]
    queries = [(i, text(draw.randint(1, 12))) for i in range(20)] + [(20, None), (21, "unheard"), (None, "wort1"), (3, "the0 the1"), (22, docs[5][1])]
    frame = spark.createDataFrame([(d, t, 1, "b") for d, t in docs], "doc_id long, text string, rank int, block string").repartition(6)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, score int")
    got = sorted(tuple(r) for r in rank_documents(frame, asked, bundle=bundle, shares=shares).collect())
    assert got == expected(docs, queries, 10)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(none, asked).count() == 0
    assert rank_documents(one, asked.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(one, asked).collect()] == [(1, 1, 1)]
