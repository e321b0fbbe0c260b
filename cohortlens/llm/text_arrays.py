"""Column-at-a-time text work inside Arrow batches: words, lines and substring hashes.

A batch of texts is one byte buffer with row offsets. Words and windows are found with numpy over
that buffer, so no Python loop runs per word. Hashes are polynomial in the position: with prefix sums
the hash of any substring is one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text handled at once. Working arrays take some 60 bytes for each byte of text.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
ASCII_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32


def _powers(base: int, count: int) -> np.ndarray:
    table = np.full(count, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_tables = [_powers(_BASE, 2), _powers(_INVERSE, 2)]


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables[0]) < count:
        size = max(count, 2 * SLICE_BYTES)
        _tables[:] = [_powers(_BASE, size), _powers(_INVERSE, size)]
    return _tables[0], _tables[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, row offsets); a row is never cut. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class SubstringHashes:
    """Hashes of any substring of a buffer; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def of_length(self, length: int) -> np.ndarray:
        """The hash at every start of a substring of this length; only the upper bits are well spread."""
        count = max(len(self._sums) - length, 0)
        values = (self._sums[length:] - self._sums[:count]) * self._inverse[:count]
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
        return values


def word_bounds(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without a breaking byte) and each row's range of words."""
    solid = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~solid[:-1]
    after[:-1] |= ~solid[1:]
    starts = np.flatnonzero(solid & before)
    return starts, np.flatnonzero(solid & after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True, breaks: np.ndarray = SPACES
                ) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and each row's range of words; A-Z count as a-z when folded."""
    starts, ends, ranges = word_bounds(data, offsets, breaks)
    return SubstringHashes(ASCII_LOWER[data] if fold_case else data).of(starts, ends), ranges


def row_of(ranges: np.ndarray) -> np.ndarray:
    """For items stored row after row, the row of each."""
    return np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))


def with_columns(shape: str, documents: DataFrame, names: Sequence[str]) -> StructType:
    """The columns of `shape`, followed by these columns of the documents."""
    schema = StructType.fromDDL(shape)
    for name in names:
        schema = schema.add(name, documents.schema[name].dataType)
    return schema
