"""Byte-level BPE by a search for the one sequence of tokens that a deterministic automaton accepts.

The automaton accepts exactly the token sequences that BPE produces. It starts with one state and a
loop for each byte. Each merge `a b -> c`, taken in order, adds a gadget: wherever `a` could be
followed by `b`, the path is closed and an arc `c` is put in its place, which leaves the states that `a`
left and leads to a copy of the state that `b` led to. A state is thus known by the token that led to it.
States and arcs are not written out. For each token the merge that made it and its two parts are kept, and
for each closed path the merge that closed it; whether a state has an arc is found by undoing merges.

Encoding tries the tokens that end at each byte, longest first, until one has an arc after the token before
it, and so finds the one accepted path that spells a word. Decoding joins the labels of the arcs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from cohortlens.llm.encoding import KNOWN_WORDS, LONGEST_KNOWN, byte_letters, share_definition, texts_of

BEGINNING = 5  # bytes
KNOWN_BEGINNINGS = 200_000
KNOWN_ARCS = 500_000
ROWS_AT_ONCE = 500  # texts held in Python at a time

# The split of byte-level BPE: contractions, then letters, digits or other signs with one space before, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A lone space or line feed between other signs always starts a new word; other white space needs the full pattern.
_MIXED_SPACE = regex.compile(r"\s\s|[^\S \n]")


class TokenAutomaton:
    """Encodes and decodes with the vocabulary and merges of a tokenizers file of byte-level BPE."""

    def __init__(self, definition: str):
        source = json.loads(definition)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        to_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = source["model"]["vocab"]
        special = {t["content"]: t["id"] for t in source.get("added_tokens", [])}
        self.labels = {i: to_bytes(t) for t, i in vocabulary.items() if t not in special}
        self.token_of = {label: i for i, label in self.labels.items()}
        self.labels |= {i: t.encode() for t, i in special.items()}
        self._special = special
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._sizes = {token: len(label) for label, token in self.token_of.items()}
        # The longest token at the end of each beginning of a token, and the next shorter one at the end of each token.
        self._ending: dict[bytes, int] = {}
        for label in self.token_of:
            for end in range(len(label), 0, -1):
                if label[:end] in self._ending:
                    break
                self._ending[label[:end]] = self._token_at_end(label[:end], 0)
        self._shorter = {token: self._token_at_end(label, 1) for label, token in self.token_of.items() if len(label) > 1}

        self._starts_like: dict[int, int] = {}
        self._ends_like: dict[int, int] = {}
        self._made: dict[int, int] = {}  # the merge that made a token; bytes were there from the start
        self._closed: dict[tuple[int, int], int] = {}
        for order, pair in enumerate(source["model"]["merges"], 1):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._add_gadget(order, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self._arcs: dict[int, bool] = {}  # arcs looked up so far, by state and token
        self._begun: dict[bytes, list[int]] = {}
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def _token_at_end(self, text: bytes, start: int) -> int:
        return next(self.token_of[text[k:]] for k in range(start, len(text)) if text[k:] in self.token_of)

    def _add_gadget(self, order: int, left: int, right: int, made: int) -> None:
        self._closed.setdefault((left, right), order)
        if made not in self._made:
            self._starts_like[made], self._ends_like[made], self._made[made] = left, right, order

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether the finished automaton has an arc `token` in the state that `state` led to.

        Follows both back to the gadgets that made them. A path closed before the younger one was made
        was never copied. Merges of one kind apply from the left, so a pair further left goes first.
        """
        limit = len(self._closed) + len(self._made) + 2
        while True:
            if self._closed.get((state, token), limit) < limit:
                return False
            age_state, age_token = self._made.get(state, 0), self._made.get(token, 0)
            if not age_state and not age_token:
                return True
            if age_state > age_token:
                state, limit = self._ends_like[state], age_state
            else:
                token, limit = self._starts_like[token], age_token + 1

    def encode_word(self, word: str) -> list[int]:
        """Go through the bytes; at each place exactly one token ends the accepted path so far."""
        text = word.encode("utf-8", "surrogatepass")
        arcs, ending, sizes, start = self._arcs, self._ending, self._sizes, 0
        # The token that ends after each byte; words that begin alike share the first of them.
        last = self._begun.get(text[:BEGINNING], [])[:]
        for end in range(len(last) + 1, len(text) + 1):
            # No token that ends here or later can begin before `start`.
            while (token := ending.get(text[start:end])) is None:
                start += 1
            while (size := sizes[token]) < end:
                step = last[end - size - 1] << 32 | token
                open_ = arcs.get(step)
                if open_ is None:
                    open_ = arcs[step] = self._has_arc(last[end - size - 1], token)
                if open_:
                    break
                token = self._shorter[token]
            last.append(token)
            if end == BEGINNING and len(self._begun) < KNOWN_BEGINNINGS:
                self._begun[text[:BEGINNING]] = last[:]
        ids, end = [], len(text)
        while end:
            token = last[end - 1]
            ids.append(token)
            end -= sizes[token]
        return ids[::-1]

    def _word_ids(self, word: str) -> bytes:
        """The ids of a word, or of a stretch between two spaces that holds several."""
        ids = self._known.get(word) or self._older.get(word)
        if ids is None:
            # Most are a Latin word behind a space, which needs no pattern.
            alone = word.removeprefix(" ").isalpha() and (word.isascii() or max(word) < "\u0250")
            if alone or len(parts := WORDS.findall(word)) < 2:
                word_ids = self.encode_word(word)
                ids = pack(f"<{len(word_ids)}I", *word_ids)
            else:
                ids = b"".join(map(self._word_ids, parts))
        if len(word) <= LONGEST_KNOWN:
            self._known[word] = ids
        return ids

    def _look_up(self, words: list[str]) -> bytes:
        ids = list(map(self._known.get, words))
        if None in ids:
            if len(self._known) > KNOWN_WORDS // 2:
                self._older, self._known = self._known, {"": b""}
            if len(self._arcs) > KNOWN_ARCS:
                self._arcs.clear()
            for k, part in enumerate(ids):
                if part is None:
                    ids[k] = self._word_ids(words[k])
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self._cut and len(parts := self._cut.split(text)) > 1:
            return b"".join(np.array([self._special[p]], "<u4").tobytes() if k % 2 else self.encode(p)
                            for k, p in enumerate(parts))
        if "\0" in text or _MIXED_SPACE.search(text):
            return self._look_up(WORDS.findall(text))
        words: list[str] = []
        for line in text.split("\n"):
            words += line.replace(" ", "\0 ").split("\0")  # every space starts a new word
            words.append("\n")
        return self._look_up(words[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """Join the labels; bytes that are no UTF-8 become replacement signs."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton_of(definition: str) -> TokenAutomaton:
    return TokenAutomaton(definition)


def _lists(values: list[bytes]) -> pa.Array:
    sizes = np.array([0, *map(len, values)], np.int64) // 4
    return pa.LargeListArray.from_arrays(np.cumsum(sizes), np.frombuffer(b"".join(values), "<i4")).cast(pa.list_(pa.int32()))


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _encode(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(definition.value)
        for batch in _small(batches):
            ids = _lists([automaton.encode(text) for text in texts_of(batch["text"])])
            yield pa.RecordBatch.from_arrays([batch["id"], ids], names=["id", "ids"])
    return run


def _decode(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(definition.value)
        for batch in _small(batches):
            lists = batch["ids"]
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            texts = [automaton.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["id"], lists, pa.array(texts, pa.string())], names=["id", "ids", "text"])
    return run


def encode_texts(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids): the token ids of every whole text, without special tokens around them.

    A null or empty text has no ids. The strings of special tokens inside a text are encoded as these
    tokens. Rows keep their ids as they are, null and repeated ones too.
    """
    definition = share_definition(documents.sparkSession, tokenizer_file)
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_encode(definition), "id long, ids array<int>").withColumnRenamed("id", id_column))


def decode_ids(encoded: DataFrame, tokenizer_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """(id, ids, text): the text that the ids spell; null ids count as none. An unknown id is an error."""
    definition = share_definition(encoded.sparkSession, tokenizer_file)
    ids = F.coalesce(F.col(ids_column), F.array().cast("array<int>"))
    return (encoded.select(F.col(id_column).cast("long").alias("id"), ids.alias("ids"))
            .mapInArrow(_decode(definition), "id long, ids array<int>, text string").withColumnRenamed("id", id_column))
