"""The hash tree against a plain version that builds it level by level."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from sensorlake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, node string, place int"


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's neighbours (left, right) by level."""
    proofs = [[] for _ in leaves]
    level, members = list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        above, owners = [], []
        for i in range(0, len(level), 3):
            run = level[i : i + 3]
            for k in range(len(run)):
                for m in members[i + k]:
                    proofs[m].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(H(*run))
            owners.append([m for k in range(len(run)) for m in members[i + k]])
        level, members = above, owners
    return (level[0] if level else ""), proofs


def expected(rows) -> list[tuple]:
    sources = defaultdict(list)
    for r in rows:
        sources[r[1]].append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots, inner = {}, {}
    for s in order:
        sources[s].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
        subroots[s], inner[s] = tree([leaf(r[:5]) for r in sources[s]])
    root, outer = tree([subroots[s] for s in order])
    found = []
    for s, above in zip(order, outer):
        for r, below in zip(sources[s], inner[s]):
            node = leaf((*r[:4], r[5]))
            for a, b in below + above:
                node = H(a, node, b)
            found.append((r[0], leaf(r[:5]), subroots[s], root, H(*(a + b for a, b in below + above)), node, node == root))
    return found


def key(row):
    return str(row[0]), row[1], row[4]


@pytest.mark.parametrize("sizes", [[], [1], [1, 1], [3, 4, 1, 30], [1] * 11, [2188, 5], [2187]])
def test_matches_plain_tree(spark, sizes):
    draw = random.Random(len(sizes))
    rows = []
    for source, size in enumerate(sizes):
        for _ in range(size):
            text = draw.choice([None, "", "Zeile\nzwei", "ünï\n", "word " * 300, f"text {len(rows)}"])
            got = text if draw.random() < 0.5 else text and text.replace("\n", "")
            rows.append((len(rows) * 7 - 50, None if source == 1 else f"s{source}é", draw.choice([None, "de"]), draw.choice([None, 12]), text, got, "x", 1))
    docs = spark.createDataFrame(draw.sample(rows, len(rows)), SCHEMA).repartition(5)
    got = [tuple(r) for r in merkle.check_documents(docs).collect()]
    assert sorted(got, key=key) == sorted(expected([r[:6] for r in rows]), key=key)


def test_trees_of_many_superblocks(spark):
    rows = [(i, f"s{i % 2 and i % 5}", "en", i, f"a\nb {i}", f"a\nb {i}", "x", 1) for i in range(70)]
    rows += [(None, "s0", None, None, None, None, None, None)] * 2 + [(2**60 + 1, "s0", None, None, "far", "farther", None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in merkle.check_documents(docs, levels=1).collect()]
    assert sorted(got, key=key) == sorted(expected([r[:6] for r in rows]), key=key)
    assert sum(not r[-1] for r in got) == 2
