"""Repair of damaged conversations at the least cost, with the edits as a short audit trail.

A repaired conversation may open with a system turn; then user and assistant alternate, and the assistant
ends. Rows are kept, given another role or deleted, and empty turns can be inserted. A cost table says what
each place and state of that pattern still costs to the end. The edits on cheapest ways are then ranked by
the audits that they begin: by one letter, by two, by four and so on, joining the ranks of two halves each
time. From the edit of least rank, the pointers doubled along the way give the whole least audit.

The table sees a few bytes for each row and never its text. The texts are streamed past the finished audits
in a second step, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cohortlens.session import new_work_dir

SPACES = " \t\n\v\f\r"
RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs; keeping a row is free
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
# Roles are numbered system, user, assistant, other. The pattern starts in state 0 and is in 1, 2, 3 after the first three.
LEADS = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])  # from state by role
NEXT = np.array([2, 2, 3, 2])  # where the role leads that an edit may choose
AT_END = np.array([0, 2 * INSERT, INSERT, 0])
MISSING = np.array([b"", b"II", b"I", b""])  # inserted after the last row
LEGAL = np.array([[False, True, False, False], [False, False, True, False], [False, True, False, False], [False] * 4])
LETTERS = np.frombuffer(b"DIKR\0", np.uint8)  # in the order of ties; the last stands for the end
NEVER = 1 << 40
PIECE = 1 << 15  # rows of a conversation whose edits are ranked together
TOGETHER = 1 << 16  # rows gathered before their conversations are repaired


def _row_edits(codes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
    """What deleting, keeping and relabelling each row costs to the end, by state."""
    fault = (codes >> 2)[:, None]
    stays = np.where(fault == TRUNCATED, UNFINISHED, np.where(fault > 0, NEVER, 0))
    leads = LEADS[:, codes & 3].T
    kept = np.where(leads < 0, NEVER, np.take_along_axis(after, np.maximum(leads, 0), axis=1))
    return DELETE + after, stays + kept, RELABEL + stays + after[:, NEXT]


def _costs(codes: np.ndarray, ends: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least cost to the end by place and state; a conversation has a place before each row and one behind."""
    sizes = np.diff(ends, prepend=0)
    behind = ends + np.arange(len(ends))
    table = np.empty((len(codes) + len(ends), 4), np.int64)
    table[behind] = last
    longest = np.argsort(-sizes, kind="stable")
    for step in range(1, int(sizes.max(initial=0)) + 1):
        active = longest[:np.searchsorted(-sizes[longest], -step, "right")]
        places = behind[active] - step
        best = np.minimum.reduce(_row_edits(codes[ends[active] - step], table[places + 1]))
        table[places] = np.minimum(best, INSERT + np.minimum(best[:, NEXT], INSERT + best[:, NEXT[NEXT]]))
    return table


def least_audits(codes: np.ndarray, ends: np.ndarray, last: np.ndarray = AT_END, state: int = 0
                 ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(audit, state behind the last row, cost) of conversations whose rows end at `ends`.

    `last` holds the costs behind the last row, `state` is where each conversation starts.
    """
    table = _costs(codes, ends, last)
    places = np.arange(len(codes)) + np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    own = table[places]
    deleted, kept, relabelled = _row_edits(codes, table[places + 1])
    costs = np.stack([deleted, INSERT + own[:, NEXT], kept, relabelled], axis=2)
    row, start, letter = np.nonzero(costs == own[:, :, None])  # the edits on cheapest ways
    node = places[row] * 4 + start
    to = np.where(letter == 0, start, np.where(letter == 2, LEADS[start, codes[row] & 3], NEXT[start]))
    to += (places[row] + (letter != 1)) * 4
    # Edits of one node have different letters, so its first edit begins its least audit.
    end = len(node)
    pointer = np.searchsorted(node, to)
    pointer = np.append(np.where(np.append(node, -1)[pointer] == to, pointer, end), end)
    rank, pointers = np.append(letter + 1, 0), [pointer]
    while (pointers[-1] < end).any():
        pointer = pointers[-1]
        rank = np.unique(rank * (end + 5) + rank[pointer], return_inverse=True)[1]
        pointers.append(pointer[pointer])
    first = np.append(0, ends[:-1]) + np.arange(len(ends))
    steps = np.lexsort((rank[:-1], node))[np.searchsorted(node, first * 4 + state)][:, None]
    for pointer in pointers[:-1]:
        steps = np.concatenate([steps, pointer[steps]], axis=1)
    stop = (steps < end).sum(axis=1) - 1
    audits = [line.tobytes().rstrip(b"\0") for line in LETTERS[np.append(letter, 4)[steps]]]
    return audits, to[steps[np.arange(len(ends)), stop]] & 3, table[first, state]


def _long_audit(codes: np.ndarray) -> tuple[bytes, int]:
    """The audit and cost of one long conversation, piece by piece: costs from the end, then edits from the start."""
    pieces = [codes[i:i + PIECE] for i in range(0, len(codes), PIECE)]
    lasts = [AT_END]
    for piece in reversed(pieces):
        lasts.append(_costs(piece, np.array([len(piece)]), lasts[-1])[0])
    audit, state = [], 0
    for piece, last in zip(pieces, reversed(lasts[:-1])):
        (part,), (state,), _ = least_audits(piece, np.array([len(piece)]), last, state)
        audit.append(part)
    return b"".join(audit) + MISSING[state], int(lasts[-1][0])


def _audited(table: pa.Table, begins: np.ndarray) -> pa.RecordBatch:
    codes, turns = table["code"].to_numpy(), table["turn"].fill_null(0).to_numpy()
    known = table["turn"].is_valid().to_numpy()
    ends = np.append(begins[1:], len(codes))
    sizes = ends - begins
    audits, costs = np.zeros(len(begins), object), np.zeros(len(begins), np.int64)
    # Conversations of similar length are repaired together.
    classes = np.frexp(sizes.astype(np.float64))[1]
    for size in np.unique(classes):
        chosen = np.flatnonzero(classes == size)
        if sizes[chosen[0]] >= PIECE:
            for one in chosen:
                audits[one], costs[one] = _long_audit(codes[begins[one]:ends[one]])
            continue
        stops = np.cumsum(sizes[chosen])
        rows = np.arange(stops[-1]) + np.repeat(begins[chosen] - stops + sizes[chosen], sizes[chosen])
        found, states, costs[chosen] = least_audits(codes[rows], stops)
        audits[chosen] = [a + m for a, m in zip(found, MISSING[states])]
    opens = np.zeros(len(codes), bool)
    opens[begins] = True
    roles, fault = codes & 3, codes >> 2
    count = lambda rows: np.add.reduceat(rows.astype(np.int64), begins)
    illegal = np.append(False, ~LEGAL[roles[:-1], roles[1:]]) & ~opens
    fresh = known & (opens | np.append(True, ~known[:-1]) | (np.diff(turns, prepend=0) != 0))
    lowest = np.minimum.reduceat(np.where(known, turns, np.iinfo(np.int64).max), begins)
    span = np.where(known[ends - 1], turns[ends - 1] - lowest + 1, 0)  # nulls come first
    columns = [span - count(fresh), *(count(fault == f) for f in (BLANK, DUPLICATE, TRUNCATED)), count(illegal), costs]
    return pa.RecordBatch.from_arrays(
        [table["conv_id"].take(pa.array(begins)).combine_chunks(), *map(pa.array, columns), pa.array([a.decode() for a in audits])],
        names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair whole conversations; the rows come in their order."""
    waiting: list[pa.RecordBatch] = []
    held = fresh = 0
    for batch in batches:
        waiting.append(batch)
        fresh += len(batch)
        if fresh >= max(TOGETHER, held):  # so a long conversation is searched for its end ever more rarely
            table = pa.Table.from_batches(waiting)
            begins = _begins(table)
            if len(begins) > 1:
                yield _audited(table.slice(0, int(begins[-1])), begins[:-1])
            rest = table.slice(int(begins[-1]))
            waiting, held, fresh = rest.combine_chunks().to_batches(), len(rest), 0
    if held + fresh:
        table = pa.Table.from_batches(waiting)
        yield _audited(table, _begins(table))


def _begins(table: pa.Table) -> np.ndarray:
    ids, valid = table["conv_id"].fill_null(0).to_numpy(), table["conv_id"].is_valid().to_numpy()
    return np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (valid[1:] != valid[:-1])))


class _Conversation:
    """The conversation being repaired: how far its audit is applied, and its turns so far."""

    def __init__(self, id_: int | None, audit: str):
        self.id, self.audit, self.place, self.position, self.last = id_, audit, 0, 0, ""

    def turn(self, edit: str, role: str | None, text: str) -> tuple:
        role = role if edit == "K" else "assistant" if self.last == "u" else "user"
        self.position, self.last = self.position + 1, role[:1]
        return self.id, self.position - 1, edit, role, text

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.place:self.place + 1] == "I":
            self.place += 1
            yield self.turn("I", None, "")

    def row(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.audit[self.place]
        self.place += 1
        if edit != "D":
            yield self.turn(edit, role, text)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each audit to the rows that follow it."""
    current = _Conversation(None, "")
    names = ["conv_id", "position", "edit", "role", "text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def packed(turns: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([t[k] for t in turns], type_) for k, type_ in enumerate(types)], names)

    for batch in batches:
        turns: list[tuple] = []
        for id_, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is None:
                turns += current.row(role, text)
            else:
                turns += current.inserted()  # what is missing at the end
                current = _Conversation(id_, audit)
        yield packed(turns)
    yield packed(list(current.inserted()))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of (conv_id, turn, role, text); returns their audits and their repaired turns.

    Rows count in the order of their turn, a null turn first; rows of one turn in the order of role and of a
    digest of role and text. The first fault of a row counts: its text is blank, its role and text stood before, or
    the text does not end with one of `.!?`. Cheapest edits make the roles follow the pattern system (at
    will), then user and assistant by turns, told by their first letters: (K)eeping costs 0, (R)elabelling 1,
    (D)eleting 2 and must meet blank and repeated rows, (I)nserting an empty turn 5, and a row left unfinished 5.
    Of equally cheap ways the least in letters is taken.

    Audits: (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit), one row for each conversation, where
    `gaps` counts missing turn numbers and `illegal` neighbours whose roles do not follow each other. Repaired turns: (conv_id,
    position, edit, role, text), in order within each partition, with nothing for a conversation that loses
    all rows. Null roles and texts count as empty. Rows with a null conv_id form one conversation. Ids and turns are integers.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "repaired-conversations")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"))
    order = ["conv_id", "turn", "role", "a", "b"]

    initial, solid = F.left("role", F.lit(1)), F.rtrim("text", F.lit(SPACES))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "a", "b").orderBy("turn"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(~F.col("closed"), TRUNCATED).otherwise(0)
    (rows.select(*order, role.alias("code"), (solid == "").alias("blank"), F.right(solid, F.lit(1)).isin(*".!?").alias("closed"))
     .withColumn("copy", copy).withColumn("code", F.col("code") + 4 * fault)
     .repartition("conv_id").sortWithinPartitions(*order, "copy").select("conv_id", "turn", "code")
     .mapInArrow(_audits, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
     .write.parquet(f"{folder}/audits"))
    audits = spark.read.parquet(f"{folder}/audits")

    texts = rows.select(*order, "text", F.lit(None).cast("string").alias("audit"), F.lit(1).alias("kind"))
    leads = audits.select("conv_id", "audit", F.lit(0).alias("kind"))
    repaired = (texts.unionByName(leads, allowMissingColumns=True).repartition("conv_id")
                .sortWithinPartitions("conv_id", "kind", *order[1:]).select("conv_id", "audit", "role", "text")
                .mapInArrow(_repaired, "conv_id long, position long, edit string, role string, text string"))
    return audits, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of repaired turns, as `role:text` joined by newlines; reads them in the order given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current = None, None
        for batch in batches:
            done = []
            for id_, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    digest, current = hashlib.sha256(), id_
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digests(done)
        if digest:
            yield _digests([(current, digest.hexdigest())])
    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["conv_id", "repaired_sha256"])
