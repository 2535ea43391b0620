"""Token counts of whole texts without making their token ids.

A pre-token always splits into the same pieces, and few distinct pre-tokens
make up most of a corpus.  So the count of pieces is taken once for each
distinct pre-token and joined to how often each document has it.

Documents are handled in blocks of neighbouring rows.  A block lists each of its
pre-tokens once and keeps its documents' frequencies packed by the numbers in
that list, so even the commonest word crosses the network once per block, not
once per document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrow_text import slices
from sensorlake.llm.pretokens import encode_words, pretokenizer
from sensorlake.runtime import written

#: A block has one row for each part of its documents, and then one with its list of words.
BLOCK = "block long, doc_ids binary, null_ids binary, n_bytes binary, offsets binary, frequencies binary, words array<string>"
PART_BYTES = 3 << 20


def pack(numbers: np.ndarray, times: np.ndarray) -> bytes:
    """Two arrays compressed together; steps between numbers are small, and so are times."""
    steps = np.diff(numbers.astype(np.uint32), prepend=np.uint32(0))
    planes = np.stack([steps, times.astype(np.uint32)]).view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(packed, n * 8, codec="zstd"), np.uint8).reshape(2, 4, n)
    steps, times = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint32).reshape(2, n)
    return np.cumsum(steps, dtype=np.uint32), times


class _WordList:
    """The distinct pre-tokens of a block, numbered as they come."""

    def __init__(self):
        self.places: dict[int, int] = {}
        self.words: list[str] = []

    def numbers(self, cut) -> np.ndarray:
        found = np.array([self.places.get(h, -1) for h in cut.hashes.tolist()], np.int64)
        new = np.flatnonzero(found < 0)
        found[new] = np.arange(len(new)) + len(self.words)
        self.places.update(zip(cut.hashes[new].tolist(), found[new].tolist()))
        self.words += cut.words(new)
        return found[cut.codes]


def count_tokens(docs: DataFrame, tokenizer: str | os.PathLike, text: str = "text", block_bytes: int = 32 << 20) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens.

    Counts are those of the `tokenizers` library for the byte-level BPE file
    `tokenizer`, without tokens added at the ends; an added token's string
    inside a text is one token.  A null or empty text has 0 bytes and tokens.
    Repeated rows and null ids come back as they are.  Frequencies are written
    once to the shared folder.  A block ends once it has `block_bytes` of text.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, known = TaskContext.get().partitionId() << 32, 0, _WordList()
        schema = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("doc_ids", "null_ids", "n_bytes", "offsets", "frequencies")), ("words", pa.list_(pa.string()))])
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                cut = pretokenizer(spec).cut(part["text"])
                numbers = known.numbers(cut)
                distinct = max(1, len(known.words))
                keys, times = np.unique(np.repeat(np.arange(part.num_rows), np.diff(cut.offsets)) * distinct + numbers, return_counts=True)
                n_bytes = pc.fill_null(pc.binary_length(part["text"]), 0).to_numpy().astype(np.int64)
                row = {
                    "doc_ids": pc.fill_null(part["doc_id"], 0).to_numpy().tobytes(), "null_ids": part["doc_id"].is_null().to_numpy(zero_copy_only=False).tobytes(),
                    "n_bytes": n_bytes.tobytes(), "offsets": np.searchsorted(keys, np.arange(part.num_rows + 1) * distinct).tobytes(), "frequencies": pack(keys % distinct, times),
                }
                yield pa.RecordBatch.from_pylist([{"block": block, **row}], schema)
                size += int(n_bytes.sum())
                if size >= block_bytes:
                    yield pa.RecordBatch.from_pylist([{"block": block, "words": known.words}], schema)
                    block, size, known = block + 1, 0, _WordList()
        yield pa.RecordBatch.from_pylist([{"block": block, "words": known.words}], schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = written(texts.mapInArrow(frequencies, BLOCK), "pretoken-frequencies")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = batch["word"].dictionary_encode()  # equal words stand together, so each is encoded once
            _, lengths = encode_words(pretokenizer(spec).tokenizer, same.dictionary.to_pylist())
            yield pa.RecordBatch.from_arrays([batch["of_block"], batch["at"], pa.array(lengths[same.indices.to_numpy()], pa.int32())], ["of_block", "at", "n_pieces"])

    listed = blocks.where("words is not null").select(F.col("block").alias("of_block"), F.posexplode("words").alias("at", "word"))
    counted = listed.repartition("word").sortWithinPartitions("word").mapInArrow(pieces, "of_block long, at int, n_pieces int")

    def totals(key: tuple, parts: pa.Table, counted: pa.Table) -> pa.Table:
        n_pieces = np.zeros(counted.num_rows, np.int64)
        n_pieces[counted["at"].to_numpy()] = counted["n_pieces"].to_numpy()
        found = [pa.table({"doc_id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64())})]
        for row in parts.to_pylist():
            offsets = np.frombuffer(row["offsets"], np.int64)
            numbers, times = unpack(row["frequencies"], int(offsets[-1]))
            total = np.concatenate([[0], np.cumsum(n_pieces[numbers] * times)])
            ids = pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["null_ids"], bool))
            found.append(pa.table({"doc_id": ids, "n_bytes": np.frombuffer(row["n_bytes"], np.int64), "n_tokens": total[offsets[1:]] - total[offsets[:-1]]}))
        return pa.concat_tables(found)

    parts = blocks.where("words is null").drop("words")
    return parts.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(totals, "doc_id long, n_bytes long, n_tokens long")
