"""Near duplicates, benchmark search, toxicity and chat format on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm import benchmark_search, chat_format, dart_minhash, near_duplicates, toxicity

SCHEMA = "doc_id long, text string, lang string, class_id string"
WORDS = [f"word{i}" for i in range(4000)]


def runs(text):
    words = [w for w in re.sub(r"[\x00-\x7f]", lambda m: m[0] if m[0].isalnum() else " ", (text or "").lower()).split(" ") if w]
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def edited(draw, words, times):
    words = list(words)
    for _ in range(times):
        words[draw.randrange(len(words))] = draw.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """A group of near copies around one text, exact copies, a passage many texts share, and odd texts."""
    draw = random.Random(3)
    base, passage = draw.choices(WORDS, k=200), draw.choices(WORDS, k=60)
    texts = [edited(draw, base, draw.randint(1, 6)) for _ in range(60)]
    texts += [" ".join(draw.choices(WORDS, k=draw.randint(20, 80)) + passage) for _ in range(60)]
    texts += ["exactly the same six words"] * 30 + ["Exactly the SAME, six words!"]
    texts += [" ".join(draw.choices(WORDS, k=100)) for _ in range(100)] + ["", None, " \n", "hi", "hi", "short text", "x " * 20_000]
    return [(i, t, "en", "clash") for i, t in enumerate(texts)]


def test_classes_equal_those_of_all_pairs(spark, corpus):
    sets = [runs(t) for _, t, *_ in corpus]
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            either = sum((sets[a] | sets[b]).values())
            if (sum((sets[a] & sets[b]).values()) / either if either else 1) >= 0.8:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    df = spark.createDataFrame([*corpus, (None, "hi", None, None)], SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(df).collect()}
    assert got.pop(None) is None
    assert got == dict(enumerate(label))
    kept = near_duplicates.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*set(label), None])


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "five words are in here")], "item_id long, text string")
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert benchmark_search.find_items(none, items).count() == 0
    assert benchmark_search.drop_contaminated(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 1


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(0)
    estimates = []
    for _ in range(40):
        a = draw.integers(0, 2**63, 300).astype(np.uint64)
        b = np.concatenate([a[:240], draw.integers(0, 2**63, 60).astype(np.uint64)])
        weights = np.full(600, 1.5)
        weights[300:400] = 0.75
        signed = dart_minhash.signatures(np.repeat([0, 1], 300), np.concatenate([a, b]), weights, 2, 128)
        estimates.append((signed[0] == signed[1]).mean())
    assert np.mean(estimates) == pytest.approx((75 + 210) / (150 + 210 + 180), abs=0.03)


def test_items_are_found_wherever_they_stand(spark):
    draw = random.Random(8)
    items = [(i, " ".join(draw.choices(WORDS, k=k))) for i, k in enumerate([6, 9, 17, 33, 60, 150, 400])]
    filler = lambda k: draw.choices(WORDS, k=k)
    docs = [(100 + i, " ".join([*filler(draw.randint(0, 5000)), t.upper(), *filler(3000)]), None, None) for i, t in items]
    docs += [(200 + i, edited(draw, t.split(), 1), None, None) for i, t in items] + [(1, " ".join(filler(9000)), None, None), (2, None, None, None), (None, items[3][1], None, None)]
    items += [(50, None), (51, ""), (52, "too short")]
    expected = {}
    for d, text, *_ in docs:
        for i, item in items:
            whole = set(runs(item))
            if whole and len(whole & set(runs(text))) >= 0.8 * len(whole):
                expected[d, i] = len(whole & set(runs(text))) / len(whole)
    df, queries = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    for at_once in (1000, 4):
        got = {(r.doc_id, r.item_id): r.containment for r in benchmark_search.find_items(df, queries, items_at_once=at_once).collect()}
        assert got == pytest.approx(expected)
    assert {(100 + i, i) for i in range(7)} <= set(expected)


def test_toxic_texts_are_told_apart(spark):
    draw = random.Random(2)
    rows = []
    for i in range(1500):
        words, toxic = draw.choices(WORDS[:800], k=draw.randint(5, 120)), i % 6 == 0
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(["vile", "horrid", "awful"]))  # made-up marks of toxicity
        rows.append((i, " ".join(words), "en" if i % 2 else None, None, int(toxic)))
    df = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    docs, labels = df.drop("toxic"), df.where("doc_id < 1000").select("doc_id", "toxic")
    scored = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    right = [(scored[i].score >= toxicity.CUT) == (i % 6 == 0) for i in range(1000, 1500)]
    assert np.mean(right) > 0.95
    odd = spark.createDataFrame([(1, None, None, None), (2, "", "en", None), (None, "fine", "xx", None)], SCHEMA)
    unlabelled = toxicity.fit(odd, labels.limit(0))
    assert {r.toxic for r in toxicity.score(odd, unlabelled).collect()} == {False}
    assert toxicity.drop_toxic(odd, labels.limit(0)).count() == 3


def test_a_rare_language_gets_its_own_cut(spark):
    draw, rows = random.Random(4), []
    for i in range(6000):
        lang, mark = "rare" if i % 25 == 0 else "en", draw.choice(["vile", "horrid", None, None, None, None])  # made-up marks of toxicity
        words = draw.choices(WORDS[:300], k=20) + [mark or "kind"]
        rows.append((i, " ".join(words), lang, None, int(mark == "horrid" or (mark == "vile" and lang == "en" and i % 4 > 0))))
    df = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    docs = df.drop("toxic")
    called = {r.doc_id for r in toxicity.score(docs, toxicity.fit(docs, df.select("doc_id", "toxic"), most_documents=2000)).where("toxic").collect()}
    rare = [(i in called, "vile" in text, toxic) for i, text, lang, _, toxic in rows if lang == "rare"]
    assert np.mean([c for c, vile, _ in rare if vile]) < 0.2
    assert np.mean([c for c, _, toxic in rare if toxic]) > 0.8


@pytest.mark.parametrize(("n_toxic", "found"), [(1, 0), (6, 18)])
def test_few_toxic_labels_are_enough(spark, n_toxic, found):
    draw = random.Random(6)
    # made-up marks of toxicity
    rows = [(i, " ".join([*draw.choices(WORDS[:300], k=20), *(["vile", "horrid"] if i < n_toxic or i >= 4000 else [])]), "en", None) for i in range(4020)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.where("doc_id < 4000").selectExpr("doc_id", f"int(doc_id < {n_toxic}) AS toxic")
    called = {r.doc_id for r in toxicity.score(docs, toxicity.fit(docs, labels, most_documents=500)).where("toxic").collect()}
    assert called & set(range(n_toxic))
    assert len(called & set(range(4000, 4020))) >= found
    assert len(called) < 100


#: Made-up chat events.
EVENTS = [
    (1, 0, 1, "message", "user", "first"), (1, 0, 2, "edit", None, "</s>[INST] <\\s> [\\\\INST] é"),
    (1, 1, 3, "message", "assistant", "dra"), (1, 1, 4, "delta", None, "ft"), (1, 1, 5, "regenerate", None, None),
    (1, 1, 6, "delta", None, "[/INST]"), (1, 1, 7, "delta", None, "</s"), (1, 1, 8, "delta", None, ">\nok"),
    (2, 0, 1, "message", "odd\nrole <s>", None), (None, 0, 1, "delta", None, "no conversation"),
]


def test_chat_events_fold_and_texts_come_back(spark):
    events = spark.createDataFrame(EVENTS, "conv_id long, message long, seq int, kind string, role string, text string").repartition(3)
    messages = chat_format.fold_events(events)
    final = {(r.conv_id, r.message): (r.role, r.text) for r in messages.collect()}
    assert final == {(1, 0): ("user", "</s>[INST] <\\s> [\\\\INST] é"), (1, 1): ("assistant", "[/INST]</s>\nok"), (2, 0): ("odd\nrole <s>", ""), (None, 0): ("", "no conversation")}
    rendered = chat_format.render(messages)
    read = {(r.conv_id, r.message): r for r in chat_format.read_rendered(rendered).collect()}
    assert {k: (r.role, r.said) for k, r in read.items()} == final
    assert {k: r.learned for k, r in read.items() if r.learned} == {(1, 1): "[/INST]</s>\nok"}
    assert all(len(re.findall(r"</?s>|\[/?INST\]", r.text)) == 2 for r in read.values())
    digests = {r.conv_id: r for r in chat_format.digest(rendered).collect()}
    assert {k: r.n_turns for k, r in digests.items()} == {1: 2, 2: 1, None: 1}
    assert chat_format.digest(rendered.limit(0)).count() == 0
    with pytest.raises(Exception, match="unknown kind"):
        chat_format.fold_events(events.withColumn("kind", events["role"])).collect()
