"""Line-first cleaning of documents, with the counts that quality rules need.

Every line is judged by itself: too many signs, a row of menu entries, a boilerplate phrase, mostly
punctuation, or no closing mark at its end. Failing lines are removed. A document is rejected if that takes too much of its text, if it has too few words, or
if too many of its words stand in repeated passages.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cohortlens.llm.text_arrays import SPACES, SubstringHashes, mix, row_of, text_slices, word_bounds
from cohortlens.session import let_workers_import

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

MAX_SYMBOL_PERCENT = 10  # of a line's bytes
MAX_MARK_PERCENT = 30  # punctuation among a line's visible characters
MIN_MENU_MARKS = 3
MAX_LOST_PERCENT = 50
# Phrases of page furniture and notices, in lower case.
BOILERPLATE = (
    "accept all cookies", "add to cart", "all rights reserved", "back to top", "click here to", "cookie policy",
    "enable javascript", "leave a comment", "lorem ipsum", "powered by wordpress", "privacy policy", "read more",
    "share on facebook", "sign up for our", "skip to content", "subscribe to our", "terms of service", "terms of use",
    "this site uses cookies",
)
_PHRASES = re.compile(b"|".join(re.escape(p.encode()) for p in BOILERPLATE), re.IGNORECASE)
# Texts are searched as bytes, where a character class would match single bytes of a longer character.
_one_of = lambda characters: b"(?:" + b"|".join(re.escape(c.encode()) for c in characters) + b")"
_MENU_MARKS = re.compile(b" " + _one_of("|>•·") + b"(?= )|" + _one_of("»"))
_IS_MARK = np.isin(np.arange(256), list(string.punctuation.encode()))
_WIDE_MARKS = re.compile(_one_of("…–—‘’“”„«»¡¿•·、。，！？：；（）「」『』।॥؟،؛۔"))
# What may end a line: a closing mark, then quotes and brackets. Thai and Lao are written without such marks.
_CLOSED = re.compile(b"(?:" + _one_of(".!?:;…。．！？：；।॥؟؛۔።།") + _one_of("\"')]}*_’”“»›」』）") + b"*|\xe0[\xb8-\xbb][\x80-\xbf])\\Z")
_TAIL_BYTES = 32  # enough for a closing mark with all that follows it
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_LINE_END = np.arange(256) == ord("\n")


def _per_row(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[ends] - sums[starts]


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, how often its row holds it, and whether it is the first of its kind."""
    _, first, which, counts = np.unique(mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1))),
                                        return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(rows), bool)
    is_first[first] = True
    return counts[which], is_first


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each row of a slice."""
    starts, ends, ranges = word_bounds(data, offsets)
    hashes = SubstringHashes(data)
    words = hashes.of(starts, ends)
    rows, count = row_of(ranges), len(words)

    covered = np.zeros(count + 1, np.int64)
    if count >= WINDOW_WORDS:
        windows = sum(mix(words[k:count - WINDOW_WORDS + 1 + k] + np.uint64(k)) for k in range(WINDOW_WORDS))
        whole = np.flatnonzero(rows[:count - WINDOW_WORDS + 1] == rows[WINDOW_WORDS - 1:])
        times, _ = _repeats(rows[whole], windows[whole])
        repeated = whole[times > 1]
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + WINDOW_WORDS, -1)

    line_starts, line_ends, line_ranges = word_bounds(data, offsets, _LINE_END)
    worded = _per_row(~SPACES[data], line_starts, line_ends) > 0
    line_rows = row_of(line_ranges)[worded]
    _, first = _repeats(line_rows, hashes.of(line_starts[worded], line_ends[worded]))
    return {
        "n_words": np.diff(ranges),
        "word_chars": _per_row(~SPACES[data] & (data & 0xC0 != 0x80), offsets[:-1], offsets[1:]),
        "n_symbols": _per_row(_IS_SYMBOL[data], offsets[:-1], offsets[1:]),
        "n_dup_lines": np.bincount(line_rows[~first], minlength=len(offsets) - 1),
        "n_repeat_words": _per_row(np.cumsum(covered[:-1]) > 0, ranges[:-1], ranges[1:]),
    }


def _is_closed(line: bytes) -> bool:
    line = line.rstrip()
    return _CLOSED.search(line, max(0, len(line) - _TAIL_BYTES)) is not None


def failing_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of the lines that break a rule."""
    starts, ends, ranges = word_bounds(data, offsets, _LINE_END)
    sizes, content = ends - starts, data.tobytes()
    failed = 100 * _per_row(_IS_SYMBOL[data], starts, ends) > MAX_SYMBOL_PERCENT * sizes
    visible = _per_row(~SPACES[data] & (data & 0xC0 != 0x80), starts, ends)
    wide = np.array([m.start() for m in _WIDE_MARKS.finditer(content)], np.int64)
    marks = _per_row(_IS_MARK[data], starts, ends) + np.bincount(np.searchsorted(starts, wide, "right") - 1, minlength=len(starts))
    failed |= 100 * marks > MAX_MARK_PERCENT * visible
    failed |= (visible > 0) & ~np.array([_is_closed(content[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], bool)
    for pattern, least in ((_PHRASES, 1), (_MENU_MARKS, MIN_MENU_MARKS)):
        hits = np.array([m.start() for m in pattern.finditer(content)], np.int64)
        if len(hits):
            line = np.searchsorted(starts, hits, "right") - 1
            failed |= np.bincount(line, minlength=len(starts)) >= least
    return starts[failed], ends[failed], row_of(ranges)[failed]


def _without(text: bytes, gone: set[int]) -> bytes:
    """The text without the lines that start at these places."""
    kept, at = [], 0
    for line in text.split(b"\n"):
        if at not in gone:
            kept.append(line)
        at += len(line) + 1
    return b"\n".join(kept)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"]):
            part = batch.slice(first, len(offsets) - 1)
            counts = text_counts(data, offsets)
            starts, ends, rows = failing_lines(data, offsets)
            texts = part["text"]
            if len(rows):
                edited = part["text"].to_pylist()
                for row in np.unique(rows):
                    own = starts[rows == row] - offsets[row]
                    edited[row] = _without(data[offsets[row]:offsets[row + 1]].tobytes(), set(own.tolist())).decode()
                texts = pa.array(edited, pa.string())
            lost = np.bincount(rows, ends - starts, minlength=len(part)).astype(np.int64)
            words = counts["n_words"]
            base_failed = (words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * words)
            kept = ~base_failed & (100 * lost <= MAX_LOST_PERCENT * np.diff(offsets))
            yield pa.RecordBatch.from_arrays(
                [part["id"], *(pa.array(c.astype(np.int64)) for c in counts.values()), pa.array(base_failed), pa.array(kept),
                 pa.array(np.bincount(rows, minlength=len(part))), texts],
                names=["id", *counts, "base_failed", "kept", "n_failed_lines", "text"])


def clean_by_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its counts, the verdict and the text without its failing lines.

    Columns: id, n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier one), n_repeat_words (words in windows of eight words found more than once), base_failed
    (too few words or too many repeated), kept, n_failed_lines, text. Counts are of the text as given. A null
    or empty text has no words and fails; it stays null or empty. Rows with null or repeated ids are judged
    like all others.
    """
    let_workers_import(documents.sparkSession)
    shape = ("id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, kept boolean, n_failed_lines long, text string")
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(_judged, shape).withColumnRenamed("id", id_column))
