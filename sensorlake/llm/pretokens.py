"""Pre-tokens of whole texts for byte-level BPE vocabularies.

A byte-level BPE tokenizer first cuts a text into pre-tokens (words with the
space before them, numbers, runs of punctuation, white space) and then merges
bytes inside each of them only.  So a pre-token always gets the same ids, and
it is enough to encode each distinct one once.  The cut is made here for a
whole batch of texts with array operations; the ids come from the library.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from sensorlake.llm.arrow_text import mix, slice_hashes, utf8

LETTER, NUMBER, OTHER, SPACE = range(4)
#: After an apostrophe that starts a pre-token, these letters belong to it.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Above this code point no character is assigned to a letter or number class.
LAST_ASSIGNED = 0x323B0


def _spread(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


class PreTokenizer:
    """Cuts texts as the tokenizer of a `tokenizers` JSON file does."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        cut = config["pre_tokenizer"] or {}
        if (
            config.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space")
            or not cut.get("use_regex", True) or config["model"]["type"] != "BPE"
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"])
        ):
            raise ValueError("only byte-level BPE without a normalizer, added spaces or stripping is supported")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [np.array([ord(c) for c in t["content"]], np.uint32) for t in config["added_tokens"]]
        self.classes = self._classes()

    def _classes(self) -> np.ndarray:
        """The class of every code point; the library decides on those this Python does not know."""
        table = np.full(0x110000, OTHER, np.uint8)
        unknown = []
        for c in range(LAST_ASSIGNED):
            kind = unicodedata.category(chr(c))
            if kind[0] in "LN":
                table[c] = LETTER if kind[0] == "L" else NUMBER
            elif kind == "Cn":
                unknown.append(c)
        #: Unicode's White_Space property.
        table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
        for kind, before in ((LETTER, "a"), (NUMBER, "1")):
            parts = self.tokenizer.pre_tokenizer.pre_tokenize_str("".join(f"\n{before}{chr(c)}" for c in unknown))
            table[[unknown[a // 3] for _, (a, b) in parts if b - a == 2]] = kind
        return table

    def _added(self, codes: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where added tokens stand in the texts: starts and ends."""
        starts, ends = [], []
        for token in self.added:
            at = np.flatnonzero(codes[: max(0, len(codes) - len(token) + 1)] == token[0])
            for k, c in enumerate(token[1:], 1):
                at = at[(codes[at + k] == c) & ~new[at + k]]
            starts.append(at)
            ends.append(at + len(token))
        return np.concatenate([np.empty(0, np.int64), *starts]), np.concatenate([np.empty(0, np.int64), *ends])

    def cut(self, column: pa.Array) -> Cut:
        data, offsets = utf8(column)
        text = data.tobytes().decode("utf-8")
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(codes) != len(data):
            offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        n = len(codes)
        new = np.zeros(n + 4, bool)  # True where nothing before may be looked at
        new[offsets] = True
        new[n:] = True
        added, added_ends = self._added(codes, new)
        new[added] = new[added_ends] = True

        kinds = self.classes[codes]
        first = new[:n].copy()
        first[1:] |= kinds[1:] != kinds[:-1]
        after = np.flatnonzero((kinds[1:] != SPACE) & (kinds[:-1] == SPACE) & ~new[1:n]) + 1 if n else np.empty(0, np.int64)
        first[after - 1] = True  # the last white space before a word is not part of the run before it
        first[after[codes[after - 1] == 32]] = False
        apostrophe = np.flatnonzero((codes == 39) & first)
        padded = np.concatenate([codes, np.zeros(3, np.uint32)])
        for letters in CONTRACTIONS:
            at = apostrophe
            for k, c in enumerate(letters, 1):
                at = at[(padded[at + k] == ord(c)) & ~new[at + k]]
            first[at + 1] = False
            end = at + 1 + len(letters)
            first[end[end < n]] = True
        for a, b in zip(added, added_ends):
            first[a + 1 : b] = False

        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], n)
        return Cut(text, starts, ends, np.searchsorted(starts, offsets), slice_hashes(codes, starts, ends, _spread))


class Cut:
    """Pre-tokens of a batch of texts.

    `offsets` has the place of each text's first pre-token; `codes` numbers the
    distinct pre-tokens, and `hashes` has a hash of each distinct one.
    """

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, hashes: np.ndarray):
        self.text, self.starts, self.ends, self.offsets = text, starts, ends, offsets
        self.codes, self.hashes = pd.factorize(hashes)
        self._seen = np.empty(len(self.hashes), np.int64)
        self._seen[self.codes[::-1]] = np.arange(len(starts))[::-1]

    def words(self, which: np.ndarray | slice = slice(None)) -> list[str]:
        """The strings of distinct pre-tokens."""
        at = self._seen[which]
        return [self.text[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist())]


@functools.lru_cache(2)
def pretokenizer(spec: str) -> PreTokenizer:
    """One per worker process; `spec` is the text of the tokenizer's JSON file."""
    return PreTokenizer(spec)


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and how many each word has."""
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    found = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
