"""Token-id files for model training: one array of ids, with document boundaries.

A file holds the ids of consecutive documents without gaps, so a data loader
can map it into memory and read any window.  Where documents begin is kept as
an Elias-Fano sequence, which takes a few bits a document instead of an 8-byte
table entry and still finds one boundary at once (`TokenFile.span`).

Layout, little-endian but for the three numbers of the header::

    8 bytes   b"SLTOKEN2"
    uint32    bytes per id, 2 or 4 (big-endian)
    uint64    number of documents without doc_id, which come first (big-endian)
    uint64    number of ids (big-endian)
    sequence  doc_id of every other document (Elias-Fano)
    sequence  end of every document in the id array (Elias-Fano)
    ids       the array, starting at a multiple of 4 bytes
    newline   written by Spark's text writer after the content

Spark writes the files through its commit protocol, so a lost executor leaves
neither half a file nor a second copy.  Files are in doc_id order by the numbers in
their names: that of the part, then that of the file within it.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.arrow_text import slices
from sensorlake.llm.elias_fano import EliasFano
from sensorlake.llm.pretokens import encode_words, pretokenizer

MAGIC = b"SLTOKEN2"
HEAD = struct.Struct(">8sIQQ")
#: Distinct pre-tokens a worker remembers before it starts anew, at about 30 bytes each.
REMEMBERED = 1_000_000
#: Text that is encoded at once; working arrays take some 50 times as much.
ENCODED_BYTES = 1 << 20


class TokenFile:
    """Random access to one file's documents."""

    def __init__(self, data: bytes):
        magic, width, self.unnamed, n = HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.doc_ids, at = EliasFano.from_bytes(data, HEAD.size)
        self.ends, at = EliasFano.from_bytes(data, at)
        self.ids = np.frombuffer(data, np.uint16 if width == 2 else np.uint32, n, -(-at // 4) * 4)

    def span(self, i: int) -> tuple[int, int]:
        """Where document i stands in `ids`."""
        return (self.ends.select(i - 1) if i else 0), self.ends.select(i)

    def all_doc_ids(self) -> pa.Array:
        """The doc_id of every document, null for those without."""
        return pa.concat_arrays([pa.nulls(self.unnamed, pa.int64()), pa.array(self.doc_ids.all(), pa.int64())])

    @staticmethod
    def pack(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
        """A file's content; the first documents have no doc_id where there are fewer of these than ends."""
        head = HEAD.pack(MAGIC, ids.itemsize, len(ends) - len(doc_ids), len(ids)) + EliasFano.of(doc_ids).to_bytes() + EliasFano.of(ends).to_bytes()
        return head + b"\0" * (-len(head) % 4) + ids.tobytes()


class Encoder:
    """Ids of whole texts; each distinct pre-token is encoded once while remembered."""

    def __init__(self, spec: str):
        self.cutter = pretokenizer(spec)
        self.width = np.uint16 if self.cutter.tokenizer.get_vocab_size() <= 2**16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places = np.empty(0, np.uint64), np.empty(0, np.int32)  # sorted by hash
        self.lengths, self.starts, self.ids = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, self.width)

    def _places(self, cut) -> np.ndarray:
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, cut.hashes)
        known = np.zeros(len(at), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == cut.hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            new = new[np.argsort(cut.hashes[new])]
            ids, lengths = encode_words(self.cutter.tokenizer, cut.words(new))
            self.hashes = np.insert(self.hashes, at[new], cut.hashes[new])
            self.places = np.insert(self.places, at[new], np.arange(len(new), dtype=np.int32) + len(self.lengths))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
            self.ids = np.concatenate([self.ids, ids.astype(self.width)])
        return self.places[np.searchsorted(self.hashes, cut.hashes)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, `end_id` after each text, and where each text's ids end."""
        cut = self.cutter.cut(texts)
        places = self._places(cut)[cut.codes]
        lengths = self.lengths[places]
        total = np.concatenate([[0], np.cumsum(lengths)])
        found = self.ids[np.repeat(self.starts[places] - total[:-1], lengths) + np.arange(total[-1])]
        ends = total[cut.offsets[1:]]
        return np.insert(found, ends, self.width(end_id)), ends + np.arange(1, len(ends) + 1)


@functools.lru_cache(1)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | os.PathLike, end_id: int = 0, file_ids: int = 8 << 20, text: str = "text") -> None:
    """Write the ids of all documents below `path`, in ascending doc_id order.

    Every text is encoded whole; a null text has no ids but the end id, which
    follows each document.  Rows with equal doc_id stand together, those without
    one before all others.  A file has about `file_ids` ids, more only when one
    document does.  An empty table writes no file.  `tokenizer` is a byte-level BPE file of the
    `tokenizers` library; only the driver reads it.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size = _encoder(spec), [], 0

        def file() -> pa.RecordBatch:
            before = np.cumsum([0, *(len(ids) for *_, ids in held)])
            content = TokenFile.pack(*(np.concatenate(x) for x in ([d for d, _, _ in held], [e + b for (_, e, _), b in zip(held, before)], [i for *_, i in held])))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for part in slices(batch, "text", ENCODED_BYTES):
                ids, ends = encoder.encode(part["text"], end_id)
                held.append((part["doc_id"].drop_null().to_numpy(), ends, ids))
                size += len(ids)
                if size >= file_ids:
                    yield file()
                    held, size = [], 0
        if held:
            yield file()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    # Many rows without doc_id are dealt to several tasks by their texts.
    files = rows.repartitionByRange("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).sortWithinPartitions("doc_id").mapInArrow(pack, "content binary")
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files below `path`.

    Columns: doc_id, null for documents without, `start` (ids of all documents before it), n_tokens with
    the end id, and ids_crc32, the checksum of its ids as 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                file = TokenFile(content.as_buffer())
                ends = file.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                crcs = [zlib.crc32(file.ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({"path": pa.array([name.as_py()] * len(ends)), "doc_id": file.all_doc_ids(), "at": starts, "n_tokens": ends - starts, "ids_crc32": pa.array(crcs, pa.int64())})

    # The header's last 8 bytes number the ids. There is one row per file, so one window over all of them is small.
    size = F.conv(F.hex(F.substring("content", HEAD.size - 7, 8)), 16, 10).cast("long")
    numbers = [F.regexp_extract("path", pattern, 1).cast("long") for pattern in (r"part-(\d+)-[^/]*$", r"-c(\d+)[^/-]*$")]
    before = F.coalesce(F.sum("size").over(Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = files.select("path", size.alias("size")).select("path", before.alias("before"))
    found = files.mapInArrow(spans, "path string, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(offsets, "path").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
