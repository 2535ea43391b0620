"""Token files and counts against the tokenizers library itself."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm.elias_fano import EliasFano
from sensorlake.llm.token_counts import count_tokens
from sensorlake.llm.token_files import TokenFile, read_token_files, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, start int"

#: Made up: parts at which pre-tokens are cut in different ways.
PARTS = ["a", "don't", "'ll", "''s", " ", "  ", "\n", "\t", "12", "²", "é", "!?", "<|endoftext|>", "<|", "你好", "😀", "\r\n", "\x85", "　"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def rows() -> list[tuple]:
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(400)]
    odd = [None, "", "word " * 50_000, texts[0], "<|endoftext|>"]
    return [(7 * i - 900, t, 0) for i, t in enumerate(texts + odd)] + [(5, "twice", 0), (5, "twice", 0)]


def test_files_hold_what_the_library_encodes(spark, scratch, library):
    data = rows()
    write_token_files(spark.createDataFrame(data, SCHEMA).repartition(3), f"{scratch}/ids", VOCABULARY, file_ids=5000)
    got = read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for _, t, _ in data]
    expected = Counter((d, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for (d, _, _), i in zip(data, ids))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == expected
    assert [r.doc_id for r in got] == sorted(d for d, _, _ in data)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_order_of_many_files_in_one_task(spark, scratch):
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        write_token_files(spark.range(1200).selectExpr("id AS doc_id", "repeat('a b', int(id % 3)) AS text"), f"{scratch}/ids", VOCABULARY, file_ids=1)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(f.startswith("part") for f in os.listdir(f"{scratch}/ids")) == 1200
    got = read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_one_document_is_found_in_a_file(spark, scratch, library):
    write_token_files(spark.createDataFrame([(3, "some words", 0), (9, None, 0), (12, "more", 0)], SCHEMA).coalesce(1), f"{scratch}/ids", VOCABULARY)
    name = next(f for f in os.listdir(f"{scratch}/ids") if f.startswith("part"))
    with open(f"{scratch}/ids/{name}", "rb") as f:
        file = TokenFile(f.read())
    start, end = file.span(2)
    assert file.doc_ids.select(2) == 12
    assert file.ids[start:end].tolist() == [*library.encode("more").ids, 0]


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    write_token_files(none, f"{scratch}/none", VOCABULARY)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert count_tokens(none, VOCABULARY).count() == 0


@pytest.mark.parametrize("named", [[], [(-5, "below zero", 0), (3, "some words", 0)]])
def test_rows_without_id_come_first(spark, scratch, library, named):
    data = [*named, *((None, f"text {i}" if i else None, 0) for i in range(40))]
    write_token_files(spark.createDataFrame(data, SCHEMA).repartition(3), f"{scratch}/ids", VOCABULARY, file_ids=30)
    got = read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None] * 40 + [d for d, *_ in named]
    ids = [(d, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for d, t, _ in data]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((d, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, i in ids)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_counts_are_those_of_the_library(spark, library):
    data = [*rows(), (None, "no id", 0)]
    got = count_tokens(spark.createDataFrame(data, SCHEMA), VOCABULARY, block_bytes=2000).collect()
    expected = Counter((d, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t, _ in data)
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == expected


@pytest.mark.parametrize("numbers", [[], [5], [0, 0, 0], [-(2**63), 2**63 - 1], list(range(0, 90_000, 7)), sorted(random.Random(1).choices(range(10**9), k=2000))])
def test_elias_fano_round_trip(numbers):
    stored, end = EliasFano.from_bytes(b"xx" + EliasFano.of(np.array(numbers, np.int64)).to_bytes(), 2)
    assert stored.all().tolist() == numbers
    assert all(stored.select(i) == numbers[i] for i in range(0, len(numbers), 97))
