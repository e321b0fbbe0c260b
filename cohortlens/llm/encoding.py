"""Token ids from a tokenizers file, with whole words kept in a table.

Most words of a corpus are common ones. A worker encodes each word once and then looks it up, which
is several times faster than encoding every text. This is exact for tokenizers that drop white space
before they split, since no token then spans two words.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from cohortlens.session import let_workers_import

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core

KNOWN_WORDS = 500_000  # entries of a worker's table, some 100 MB; the table before it is kept too
LONGEST_KNOWN = 64


def share_definition(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer's definition to the tasks, which then need no access to its file."""
    let_workers_import(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary of a byte-level tokenizer."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)) - set(plain)))}


class WordEncoder:
    """Encodes texts without special tokens around them; ids are little-endian unsigned 32-bit."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._letters = self._tokenizer.model, byte_letters()
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}
        # Many tokenizers only lower-case a plain word; its model then needs no more preparation.
        probes = ["Word", "ab", "Straße", "ÉTÉ", "xyzzy."]
        self._plain = False
        self._stops = dict(zip(".,", self._encode_words([".", ","])))
        slow = self._encode_words(probes)
        self._plain = True
        self._plain = self._encode_words(probes) == slow

    def _plain_word(self, word: str) -> bytes | None:
        """The ids of a Latin word, if need be with a stop after it; None for any other text."""
        stop = self._stops.get(word[-1:], b"")
        lower = (word[:-1] if stop else word).lower()
        if not lower.isalpha() or not (lower.isascii() or max(lower) < "\u0250"):
            return None
        piece = lower.encode().decode("latin-1").translate(self._letters)
        return np.array([t.id for t in self._model.tokenize(piece)], "<u4").tobytes() + stop

    def _encode_words(self, words: list[str]) -> list[bytes]:
        ids = [self._plain_word(word) if self._plain else None for word in words]
        others = [k for k, part in enumerate(ids) if part is None]
        encoded = self._tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False) if others else []
        for k, found in zip(others, encoded):
            ids[k] = np.array(found.ids, "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        ids = list(map(self._known.get, words))
        if None in ids:
            missing = [k for k, part in enumerate(ids) if part is None]
            found = {word: self._older.get(word) for word in {words[k] for k in missing}}
            new = [word for word, part in found.items() if part is None]
            found |= zip(new, self._encode_words(new))
            for k in missing:
                ids[k] = found[words[k]]
            if len(self._known) > KNOWN_WORDS:
                self._older, self._known = self._known, {"": b""}
            self._known.update((w, part) for w, part in found.items() if len(w) <= LONGEST_KNOWN)
        return b"".join(ids)


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(definition)


def texts_of(column: pa.Array) -> list[str]:
    """Python texts; null counts as empty."""
    return [text or "" for text in column.to_pylist()]
