"""Host rules, mixture, shards and URL verdicts against plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from sensorlake.llm import host_quality, mixing, sharding, url_filter

SCHEMA = "doc_id long, text string, source string, size string, kept int"


@pytest.fixture(scope="module")
def data():
    """Made-up documents: one source with most rows, one text copied often, odd texts, clashing columns."""
    texts = [f"w{i} " * (i % 40) + f"some words of document {i} that\nrepeat not\n" + "same line here\n" * (i % 5) for i in range(300)]
    rows = [(i, t, "big" if i % 3 else f"s{i % 7}", "x", 1) for i, t in enumerate(texts)]
    copies = [(1000 + i, "a copied text with ten words in it or more, more", "big", None, None) for i in range(150)]
    odd = [(2000, None, None, None, None), (2001, "", "s1", None, None), (None, "no id", None, None, None), (2002, " \t\n", "empty source", None, None), (2003, "long " * 30_000, "s2", None, None), (2003, "long " * 30_000, "s2", None, None)]
    return rows + copies + odd


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measured(text):
    words, found = split(text), set()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    for i, w in enumerate(windows):
        if times[w] > 1:
            found |= set(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if split(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(found)


def test_measures_and_verdicts(spark, data):
    got = host_quality.judge(spark.createDataFrame(data, SCHEMA)).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter((d, *measured(t)) for d, t, *_ in data)
    check_verdicts(data, got)


def check_verdicts(data, got, most=0.5):
    """Rates and verdicts worked out anew from the texts alone."""
    base, rules, hosts = {}, {}, defaultdict(list)
    for _, text, source, *_ in data:
        n, chars, symbols, dup_lines, repeats = measured(text)
        n_lines = sum(bool(split(line)) for line in (text or "").split("\n"))
        base[text] = n < 10 or repeats > 0.2 * n
        rules[text] = base[text] or 10 * symbols > n or not 2 * n <= chars <= 20 * n or 10 * dup_lines > 3 * n_lines
        if source is not None:
            hosts[source].append(rules[text])
    n, failed = sum(map(len, hosts.values())), sum(map(sum, hosts.values()))
    mean = failed / n
    true = sum(len(h) * (sum(h) / len(h) - mean) ** 2 for h in hosts.values()) / n - mean * (1 - mean) * len(hosts) / n
    weight = min(max(mean * (1 - mean) / true - 1, 1), 1e6) if true > 1e-12 else 1e6
    expected = Counter()
    for doc, text, source, *_ in data:
        own = hosts.get(source)
        rate = own and (sum(own) + mean * weight) / (len(own) + weight)
        kept = not base[text] and not (own and min(rate, sum(own) / len(own)) > most)
        expected[doc, source, base[text], rate and round(rate, 6), kept] += 1
    assert Counter((r.doc_id, r.source, r.base_failed, r.host_rate and round(r.host_rate, 6), r.kept) for r in got) == expected


def test_good_document_on_its_own_host_is_kept(spark):
    """Three of five hosts have one bad document each, the others one good document each."""
    good, bad = "every word here differs from all the others in this short text", "no"
    rows = [(i, bad if i % 5 < 3 else good, f"host{i}", None, None) for i in range(500)]
    got = host_quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.kept for r in got) == 200
    check_verdicts(rows, got)


def test_repeated_long_lines_fail(spark):
    rows = [(1, "".join(f"line {i} has words of its own {i * 7}\nread more about this here\n" for i in range(50)), "s", None, None)]
    assert host_quality.judge(spark.createDataFrame(rows, SCHEMA)).first().rule_failed


def test_host_with_bad_documents_is_rejected_and_a_small_one_is_not(spark):
    good, bad = "every word here differs from all the others in this short text", "no"
    rows = [(i, good if i % 20 == 0 else bad, "bad", None, None) for i in range(400)]
    rows += [(1000 + i, good, f"good{i % 8}", None, None) for i in range(800)] + [(5000 + i, t, "small", None, None) for i, t in enumerate([bad, bad, good])]
    kept = {(r.source, r.n_words > 1): r.kept for r in host_quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept[("bad", True)] is False
    assert kept[("good1", True)] is True
    assert host_quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mixture_meets_its_targets(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    got = mixing.mix(df).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert size == Counter({s: n for s in size for n in [sum(len(split(t)) for _, t, x, *_ in data if x == s)]})
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    level = {s: target[s] / (3, 1, 2)[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or ""))) if target[s] < 2 * size[s]}
    assert max(level.values()) == pytest.approx(min(level.values()))
    assert sorted(got, key=str) == sorted(mixing.mix(df.repartition(5)).collect(), key=str)


def test_repeated_documents_keep_their_columns(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    repeated = mixing.repeat_documents(df)
    assert repeated.columns == df.columns
    times = Counter(r.doc_id for r in repeated.select("doc_id").collect())
    assert max(times[d] for d in range(300)) <= 2
    assert times[2000] == 1
    assert mixing.repeat_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark, data):
    rows = [r for r in data if r[0] != 2003]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), n_shards=5).collect()
    assert len(got) == len(rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 1
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    largest = max(r["size"] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_one_text_and_of_nothing(spark):
    same = spark.createDataFrame([(i, "equal", None, None, None) for i in range(160)], SCHEMA)
    assert {n for n in Counter(r.shard for r in sharding.shard_documents(same, 16).collect()).values()} <= {9, 10, 11}
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_url_verdicts(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    urls = [None, "", "x", "http://A.Example.ORG/en/12?x", "s://org/", "s://xorg/", "s://org", "s://fr.com/fr/a://b", "://.org/de/", "h://b.com/de/#/fr/", "h://example.org/en/2"] * 2
    got = url_filter.judge_urls(spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string"), spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        scheme, _, rest = (r.url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host.lower()).endswith("." + h) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_filter_has_no_misses_when_it_is_too_small(spark):
    keys = spark.range(5000).selectExpr("xxhash64(id) AS key")
    bloom = url_filter.BlockedBloom.of(keys, most_bytes=64)
    assert bloom.blocks.nbytes <= 64
    assert bloom.may_contain(keys.toPandas()["key"].to_numpy()).all()
    wide = url_filter.BlockedBloom.of(keys, most_bytes=1 << 20)
    others = spark.range(10_000, 20_000).selectExpr("xxhash64(id) AS key").toPandas()["key"].to_numpy()
    assert wide.may_contain(others).mean() < 0.02
