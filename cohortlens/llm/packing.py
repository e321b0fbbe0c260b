"""Packing of documents into token sequences of one length, with as few sequences as possible.

Only the lengths decide a packing, and there are no more different lengths than tokens in a sequence.
So Spark counts the pieces of each length, the packing is solved on those few counts by bin
completion, and the pieces are dealt to their places by length and rank. The solver's input and
output do not grow with the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cohortlens.llm.encoding import encoder_of, share_definition, texts_of
from cohortlens.session import new_work_dir

SEARCH_STEPS = 20_000  # completions that the solver may try after its first full packing
FILLINGS = 6  # completions kept for each open sequence
FILLING_STEPS = 3_000  # nodes visited to find them, or as many as the first one takes
RANKED_ROWS = 50_000  # rows numbered together


@dataclass(frozen=True)
class Pattern:
    """`repeats` sequences that all hold these (length, count) pieces."""

    pieces: tuple[tuple[int, int], ...]
    repeats: int


def _dominated(filling: tuple[int, ...], spare: int, lengths: list[int]) -> bool:
    """Whether one left-over piece fits in place of one or two pieces of the filling and is longer.

    Such a swap leaves smaller pieces for later and no more waste, so the filling is not needed.
    """
    sums = {a for a in filling} | {a + b for i, a in enumerate(filling) for b in filling[i + 1:]}
    singles = set(filling)
    for total in sums:
        k = bisect_right(lengths, total + spare) - 1
        if k >= 0 and (lengths[k] > total or (lengths[k] == total and total not in singles)):
            return True
    return False


def _fillings(room: int, lengths: list[int], counts: dict[int, int]) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated ways to fill the room, least waste first, as (waste, pieces)."""
    if not lengths or lengths[0] > room:
        return [(room, ())]
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = 0
    stack = [(room, len(lengths), ())]
    while stack and (steps < FILLING_STEPS or not found):
        steps += 1
        left, top, taken = stack.pop()
        k = min(top, bisect_right(lengths, left)) - 1
        while k >= 0 and taken.count(lengths[k]) >= counts[lengths[k]]:
            k -= 1
        if k < 0:
            if len(found) < FILLINGS or left < found[-1][0]:
                found = sorted([*found, (left, taken)])[:FILLINGS]
            if left == 0:
                break
            continue
        # Without this piece the rest may still do better; with it the search goes deeper first.
        if len(found) < FILLINGS or found[-1][0] > 0:
            stack.append((left, k, taken))
        stack.append((left - lengths[k], k + 1, (*taken, lengths[k])))
    best = found[0]
    return [f for f in found if f is best or not _dominated(f[1], f[0], lengths)]


def fewest_possible(counts: dict[int, int], capacity: int) -> int:
    """A lower bound: total length, and pieces over half a sequence with what cannot join them."""
    total = sum(length * n for length, n in counts.items())
    bound = -(-total // capacity)
    for small in sorted({min(length, capacity - length) for length in counts} | {1}):
        alone = sum(n for length, n in counts.items() if length > capacity - small)
        half = {length: n for length, n in counts.items() if capacity // 2 < length <= capacity - small}
        rest = sum(length * n for length, n in counts.items() if small <= length <= capacity // 2)
        room = sum((capacity - length) * n for length, n in half.items())
        bound = max(bound, alone + sum(half.values()) + max(0, -(-(rest - room) // capacity)))
    return bound


def solve(counts: dict[int, int], capacity: int, search_steps: int = SEARCH_STEPS) -> list[Pattern]:
    """Bin completion: fill the sequence around the longest piece left, in every undominated way.

    The first descent always takes the filling with the least waste, which is a best-fit packing and the
    first incumbent. The search then goes back to other fillings wherever the waste so far still allows
    a better packing. It ends at the lower bound, or after `search_steps` further completions.
    """
    counts = {length: n for length, n in counts.items() if n}
    bound = fewest_possible(counts, capacity)
    slack = lambda sequences: sequences * capacity - sum(length * n for length, n in counts.items())
    lengths = sorted(counts)
    left = dict(counts)
    best: list[Pattern] | None = None
    best_count = 0
    levels: list[tuple[list, Pattern | None, int]] = []  # untried fillings, pattern in use, waste so far
    allowed, steps, waste, used = None, 0, 0, 0

    def change(pattern: Pattern, sign: int) -> None:
        for length, n in pattern.pieces:
            before = left[length]
            left[length] = before + sign * n * pattern.repeats
            if not left[length]:
                del lengths[bisect_right(lengths, length) - 1]
            elif not before:
                lengths.insert(bisect_right(lengths, length), length)

    def options() -> list:
        longest = lengths[-1]
        left[longest] -= 1
        rest = lengths if left[longest] else lengths[:-1]
        found = [(w, (longest, *f)) for w, f in _fillings(capacity - longest, rest, left)]
        left[longest] += 1
        return found[::-1]

    if not lengths:
        return []
    levels.append((options(), None, 0))
    while levels:
        untried, pattern, waste_before = levels.pop()
        if pattern:
            change(pattern, +1)
            waste, used = waste_before, used - pattern.repeats
        if not untried or (best is not None and steps >= search_steps):
            continue
        spare, pieces = untried.pop()
        if allowed is not None and waste + spare > allowed:
            continue  # fillings are in order of waste, so the others are no better
        grouped = tuple((length, pieces.count(length)) for length in dict.fromkeys(pieces))
        repeats = min(left[length] // n for length, n in grouped)
        if allowed is not None and spare:
            repeats = min(repeats, (allowed - waste) // spare)
        pattern = Pattern(grouped, repeats)
        levels.append((untried, pattern, waste))
        change(pattern, -1)
        waste, used, steps = waste + spare * repeats, used + repeats, steps + (best is not None)
        if lengths:
            levels.append((options(), None, waste))
            continue
        best, best_count = [level[1] for level in levels], used
        if best_count <= bound:
            break
        allowed = slack(best_count - 1)
    return best


def _places(patterns: list[Pattern]) -> pa.Table:
    """Runs of ranks of a length: rank r of a run goes to sequence first + (r - rank) // per, slot (r - rank) % per."""
    rows, given, sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, n in pattern.pieces:
            rows.append((length, given.get(length, 0), n, sequence, offset))
            given[length] = given.get(length, 0) + n * pattern.repeats
            offset += length * n
        sequence += pattern.repeats
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return pa.table(dict(zip(("length", "rank", "per", "first", "offset"), columns)))


def _pieces(definition, end_id: int, capacity: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"].to_pylist(), texts_of(batch["text"])):
                ids = encoder.encode(text) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((key, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["id", "piece", "start", "length", "ids_crc32"])
    return run


def _placed(places: pa.Table):
    length, rank, per, first, offset = (places[c].to_numpy() for c in ("length", "rank", "per", "first", "offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.rec.fromarrays([length, rank], names="l,r")
        for batch in batches:
            own, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            k = np.searchsorted(keys, np.rec.fromarrays([own, ranks], names="l,r"), "right") - 1
            along = ranks - rank[k]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("id", "piece", "start", "length", "ids_crc32")),
                 pa.array(first[k] + along // per[k]), pa.array(offset[k] + along % per[k] * own)],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset): where each piece of each document lies.

    Texts are encoded, `end_id` ends each document, and documents longer than `capacity` are cut into
    pieces of that length; others stay whole. A null text counts as empty: its one piece holds the end
    id. Rows with a null or repeated id are packed like all others. An empty table gives no rows. The
    tokenizer must drop white space.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "packing")
    definition = share_definition(spark, tokenizer_file)
    shape = "id long, piece int, start long, length long, ids_crc32 long"
    (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
     .mapInArrow(_pieces(definition, end_id, capacity), shape).write.parquet(f"{folder}/pieces"))
    pieces = spark.read.parquet(f"{folder}/pieces")

    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(solve(counts, capacity))

    # Pieces of a length are numbered in parts, since very many may have the same length.
    parts = sum(counts.values()) // RANKED_ROWS + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(parts)))
    before = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32"))
    ranked = dealt.withColumn("number", number).join(before, ["length", "part"]).withColumn(
        "rank", F.col("before") + F.col("number") - 1)
    return (ranked.select("id", "piece", "start", "length", "ids_crc32", "rank")
            .mapInArrow(_placed(places), f"{shape}, sequence_id long, offset long").withColumnRenamed("id", id_column))
