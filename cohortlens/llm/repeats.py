"""Removal of passages that already stand in an earlier document, wherever they start.

A passage counts as repeated if a string of `LENGTH` bytes of it also starts in a document with a smaller
id. Equal strings are found by sorting the collection of text column by column, as in multi-document
construction of a Burrows-Wheeler transform: each round puts one more symbol in front of every string,
sorts stably by it, and updates the common prefix of neighbours. Strings of a group with a common prefix
of `LENGTH` are equal.

Only text that may repeat is sorted. Anchors, the lowest hashes of short substrings in every window of
`LENGTH` bytes, lie at the same places in equal strings. Every document asks which of its anchors other documents
hold too; the questions meet by anchor and the answers return by document. A string can repeat only if its lowest
anchor does. Such strings are sent on, with their neighbours, to the task of that anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from cohortlens.llm.text_arrays import SubstringHashes, mix, text_slices, with_columns
from cohortlens.session import new_work_dir

LENGTH = 50
ANCHOR = 16
WINDOW = LENGTH - ANCHOR + 1  # anchors that a string may have
WIDTH = 2 * LENGTH - ANCHOR  # text around an anchor: all strings that hold it
PART_BYTES = 1 << 24  # of text whose questions are answered together
SORTED_TOGETHER = 50_000  # texts sorted at once, and the rest of the last anchor
TOKEN = np.uint64(0xFFFFFFFF)  # the bits of an anchor's hash that tell it from others of its part


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every `width` neighbours."""
    step = 1
    while 2 * step <= width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    rest = width - step
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, hash, row) of the substrings that have the lowest hash in some string of `LENGTH` bytes of a row."""
    hashes = SubstringHashes(data).of_length(ANCHOR)
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lowest = _sliding(np.minimum, hashes, WINDOW)
    within = np.zeros(len(lowest) + 1, np.int64)  # strings that do not cross into another row
    long = np.diff(offsets) >= LENGTH
    np.add.at(within, offsets[:-1][long], 1)
    np.add.at(within, offsets[1:][long] - LENGTH + 1, -1)
    edge = np.zeros(WINDOW - 1, np.uint64)
    chosen = _sliding(np.maximum, np.concatenate([edge, np.where(np.cumsum(within[:-1]) > 0, lowest, 0), edge]), WINDOW)
    places = np.flatnonzero((chosen == hashes) & (hashes > 0))
    return places, hashes[places], np.searchsorted(offsets, places, "right") - 1


def _questions(parts: int):
    """The anchors of each text, packed by part of the range of hashes.

    Of an anchor that several texts of a batch hold only two ask; the others have their answer and go along as known.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = [(first, *anchors(data, offsets)[1:]) for first, data, offsets in text_slices(batch["text"])]
            if not slices:
                continue
            hashes = mix(np.concatenate([s[1] for s in slices]))
            owners = batch["id"].to_numpy()[np.concatenate([s[0] + s[2] for s in slices])]
            order = np.lexsort((owners, hashes))
            hashes, owners = hashes[order], owners[order]
            new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
            once = new | np.append(True, owners[1:] != owners[:-1])[:len(hashes)]
            hashes, owners, new = hashes[once], owners[once], new[once]
            known = np.arange(len(hashes)) - np.maximum.accumulate(np.where(new, np.arange(len(hashes)), 0)) > 1
            part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            order = np.lexsort((owners, part, known))
            edges = np.flatnonzero(np.append(True, (np.diff(part[order]) != 0) | np.diff(known[order]))[:len(order)])
            groups = np.split(order, edges[1:]) if len(order) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[[g[0] for g in groups]] if groups else [], pa.int32()), pa.array([bool(known[g[0]]) for g in groups], pa.bool_()),
                 pa.array([owners[g].tobytes() for g in groups], pa.binary()),
                 pa.array([(hashes[g] & TOKEN).astype(np.uint32).tobytes() for g in groups], pa.binary())],
                names=["part", "known", "ids", "tokens"])
    return run


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each document that another one holds too; the questions come in order of part."""
    def answered(asked: list[tuple[bytes, bytes]], known: bool = False) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(a[0] for a in asked), np.int64)
        tokens = np.frombuffer(b"".join(a[1] for a in asked), np.int32)
        if not known:
            order = np.argsort(tokens, kind="stable")
            same = np.diff(tokens[order]) == 0
            held = np.sort(order[np.append(same, False) | np.append(False, same)])
            ids, tokens = ids[held], tokens[held]
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(tokens)], names=["asker", "token"])

    current, asked = None, []
    for batch in batches:
        for part, known, ids, tokens in zip(*(batch[c].to_pylist() for c in ("part", "known", "ids", "tokens"))):
            if known:
                yield answered([(ids, tokens)], known)
                continue
            if part != current and asked:
                yield answered(asked)
                asked = []
            current = part
            asked.append((ids, tokens))
    if asked:
        yield answered(asked)


def _candidates(data: np.ndarray, offsets: np.ndarray, asked: pa.Array) -> tuple[np.ndarray, ...]:
    """(first start, last start, anchor place, row) of the strings whose lowest anchor other documents hold too.

    The lowest anchor, the first of equal ones, depends on the string alone.
    """
    places, hashes, rows = anchors(data, offsets)
    owners = np.repeat(np.arange(len(asked), dtype=np.uint64), asked.value_lengths().to_numpy())
    shared = (owners << np.uint64(32)) | asked.flatten().to_numpy().view(np.uint32)
    held = np.flatnonzero(np.isin((rows.astype(np.uint64) << np.uint64(32)) | (mix(hashes) & TOKEN), shared))
    at, rows = places[held], rows[held]
    first = np.maximum(at - WINDOW + 1, offsets[rows])
    last = np.minimum(at, offsets[rows + 1] - LENGTH)
    for step in range(1, WINDOW):
        left, right = np.maximum(held - step, 0), np.minimum(held + step, len(places) - 1)
        near_left, near_right = (places[left] > at - WINDOW) & (left < held), (places[right] < at + WINDOW) & (right > held)
        if not (near_left.any() or near_right.any()):
            break
        first = np.maximum(first, np.where(near_left & (hashes[left] <= hashes[held]), places[left] + 1, 0))
        last = np.minimum(last, np.where(near_right & (hashes[right] < hashes[held]), places[right] - WINDOW, last))
    some = first <= last
    return first[some], last[some], at[some], rows[some]


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of strings that may repeat, under a hash of their anchor.

    Of equal texts in a batch only those of the smallest id are compared further; the others are repeats, without text.
    """
    for batch in batches:
        batch = batch.filter(batch["asked"].is_valid())
        ids, asked = batch["id"].to_numpy(), batch["asked"]
        versions = pc.if_else(batch["several"].fill_null(False), batch["a"].fill_null(0), 0).to_numpy()
        for first, data, offsets in text_slices(batch["text"]):
            begins, lasts, places, rows = _candidates(data, offsets, asked.slice(first, len(offsets) - 1))
            if not len(begins):
                continue
            ends, hashes, owners = lasts + LENGTH, SubstringHashes(data), ids[first + rows]
            keys, whole = hashes.of(places, places + ANCHOR), hashes.of(begins, ends)
            order = np.lexsort((owners, keys, whole))
            new = np.append(True, (np.diff(whole[order]) != 0) | (np.diff(keys[order]) != 0) | (np.diff((ends - begins)[order]) != 0))
            least = owners[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            repeat = np.zeros(len(begins), bool)
            repeat[order] = owners[order] > least
            sizes = np.where(repeat, 0, ends - begins)
            text = data[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
            context = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(repeat, whole ^ mix(owners.view(np.uint64)), keys).view(np.int64)), pa.array(owners),
                 pa.array(versions[first + rows]), pa.array(begins - offsets[rows]),
                 pa.array(np.where(repeat, ends - begins, begins - places + WINDOW - 1).astype(np.int32)), context],
                names=["anchor", "id", "version", "start", "lead", "context"])


def earlier_copies(columns: np.ndarray, begin: np.ndarray, end: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For texts aligned at their anchors: which strings, by first column, also stand in a text of a smaller id.

    `columns` has one text a row, which fills the columns from `begin` to `end`.
    """
    count = len(columns)
    found = np.zeros((count, WINDOW), bool)
    order, common = np.arange(count), np.full(count, LENGTH, np.uint8)
    common[0] = 0
    levels = max(1, count.bit_length())
    for column in range(columns.shape[1] - 1, -1, -1):
        symbols = columns[order, column]  # what precedes each string, in the order of the strings
        moved = np.argsort(symbols, kind="stable")
        # The common prefix of new neighbours: one more than the least between their old places.
        least = [common]
        for level in range(1, levels):
            half = 1 << (level - 1)
            if len(least[-1]) <= half:
                break
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        left, right = moved[:-1] + 1, moved[1:]
        same = symbols[moved[1:]] == symbols[moved[:-1]]
        left, right = left[same], right[same]
        level = np.frexp((right - left + 1).astype(np.float64))[1] - 1
        reach = np.empty(len(left), np.uint8)
        for k in np.unique(level):
            rows = np.flatnonzero(level == k)
            reach[rows] = np.minimum(least[k][left[rows]], least[k][right[rows] - (1 << int(k)) + 1])
        common = np.zeros(count, np.uint8)
        common[1:][same] = np.minimum(reach + 1, LENGTH)
        order = order[moved]
        # Before `LENGTH` rounds the strings are shorter than that, and common prefixes start out too long.
        if column <= columns.shape[1] - LENGTH:
            groups = np.flatnonzero(common < LENGTH)
            whole = (begin[order] <= column) & (end[order] >= column + LENGTH)
            first = np.minimum.reduceat(np.where(whole, ids[order], np.iinfo(np.int64).max), groups)
            found[order, column] = whole & (np.repeat(first, np.diff([*groups, count])) < ids[order])
    return found


def _spans(table: pa.Table) -> pa.RecordBatch:
    known = pc.equal(pc.binary_length(table["context"]), 0)
    repeats, table = table.filter(known), table.filter(pc.invert(known))
    done = [repeats["id"], repeats["version"], repeats["start"], pc.add(repeats["start"], repeats["lead"].cast(pa.int64()))]
    if not len(table):
        return pa.RecordBatch.from_arrays([c.combine_chunks() for c in done], names=["id", "version", "start", "stop"])
    ids, versions, starts, lead = (table[c].to_numpy() for c in ("id", "version", "start", "lead"))
    contexts = table["context"].combine_chunks()
    contexts = contexts.chunk(0) if isinstance(contexts, pa.ChunkedArray) else contexts
    bounds = np.frombuffer(contexts.buffers()[1], np.int32)[contexts.offset:contexts.offset + len(contexts) + 1].astype(np.int64)
    sizes = np.diff(bounds)
    columns = np.zeros((len(ids), WIDTH), np.uint8)
    to = np.repeat(np.arange(len(ids)) * WIDTH + lead - (bounds[:-1] - bounds[0]), sizes) + np.arange(sizes.sum())
    columns.reshape(-1)[to] = np.frombuffer(contexts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    found = earlier_copies(columns, lead, lead + sizes, ids)
    change = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (rows, opened), (_, closed) = np.nonzero(change == 1), np.nonzero(change == -1)
    place = starts[rows] - lead[rows]
    found = (ids[rows], versions[rows], place + opened, place + closed - 1 + LENGTH)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([a.to_numpy(), b])) for a, b in zip(done, found)],
                                      names=["id", "version", "start", "stop"])


def _sorted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the texts of whole anchors together; the batches come in order of anchor."""
    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        rows += len(batch)
        if rows >= SORTED_TOGETHER:
            table = pa.Table.from_batches(waiting)
            keys = table["anchor"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield _spans(table.slice(0, cut))
            waiting, rows = table.slice(cut).combine_chunks().to_batches(), len(table) - cut
    if rows:
        yield _spans(pa.Table.from_batches(waiting))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, gone, runs, kept = [], [], [], []
        for text, starts, stops in zip(*(batch[c].to_pylist() for c in ("text", "starts", "stops"))):
            text = text or b""
            sizes.append(len(text))
            if not starts:
                gone.append(0)
                runs.append(0)
                kept.append(text)
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, stops, -1)
            covered = np.cumsum(edges[:-1]) > 0
            gone.append(int(covered.sum()))
            runs.append(int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~covered].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], *(pa.array(c, pa.int64()) for c in (sizes, gone, runs)), pa.array(kept, pa.binary()), *batch.columns[4:]],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept", *batch.schema.names[4:]])


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every document.

    Each byte goes that lies in a string of 50 bytes which also starts in a document with a smaller id, in the
    texts as given. `kept` holds the remaining bytes joined up, `n_spans` counts the runs removed. A null text
    counts as empty. Rows with a null id stay whole and remove nothing. Ids are integers; rows that share an
    id count as one document's texts: they do not remove each other's passages, and each loses only its own.
    The columns in `carry` come back with their row; their names must differ from all names used here.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "repeats")
    text = F.col(text_column).cast("binary")
    # The hash tells different texts of an id apart; shorter texts lose nothing and need none.
    texts = documents.select(text.alias("text"), F.col(id_column).cast("long").alias("id"),
                             F.when(F.length(text) >= LENGTH, F.xxhash64(text)).alias("a"), *[F.col(c) for c in carry])

    # Whole copies first: only the smallest id of equal texts is searched for passages.
    (texts.where("id is not null and a is not null")
     .select("id", "a", F.xxhash64(F.lit(1), "text").alias("b"), F.length("text").alias("n"))
     .write.parquet(f"{folder}/contents"))
    contents = spark.read.parquet(f"{folder}/contents")
    firsts = contents.groupBy("a", "b", "n").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    contents.join(firsts, ["a", "b", "n"]).where("id > first").select("id", "a", "n").distinct().write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")

    parts = (contents.agg(F.sum("n")).first()[0] or 0) // PART_BYTES + 1
    answers = (texts.where("id is not null and a is not null").join(copies, ["id", "a"], "left_anti").select("id", "text")
               .mapInArrow(_questions(parts), "part int, known boolean, ids binary, tokens binary")
               .repartition(F.when(F.col("known"), F.xxhash64("ids")).otherwise(F.col("part"))).sortWithinPartitions("known", "part")
               .mapInArrow(_answers, "asker long, token int").groupBy("asker").agg(F.collect_list("token").alias("asked")))
    # Few ids have several texts; only theirs carry the hash as their version through the search, others carry 0.
    several = (contents.groupBy(F.col("id").alias("owner")).agg((F.min("a") < F.max("a")).alias("several")).where("several"))
    # Both joins below use this one shuffle of the texts. So both take all its columns and rows; no filter may move below it.
    dealt = texts.repartition("id")
    columns = ["text", "id", "a", *carry]
    spans = (dealt.join(answers.join(several, F.col("asker") == F.col("owner"), "left"), F.col("id") == F.col("asker"), "left")
             .select(*columns, "asked", "several")
             .mapInArrow(_contexts, "anchor long, id long, version long, start long, lead int, context binary")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_spans, "id long, version long, start long, stop long"))
    spans = spans.union(copies.select("id", F.col("a").alias("version"), F.lit(0).cast("long"), F.col("n").cast("long")))
    marks = spans.groupBy(F.col("id").alias("marked")).agg(F.collect_set(F.struct("version", "start", "stop")).alias("spans"))
    own = F.filter("spans", lambda span: F.col("a").isNotNull() & span["version"].isin(F.lit(0), F.col("a")))
    shape = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return (dealt.join(marks, F.col("id") == F.col("marked"), "left").select(*columns, own.alias("own"))
            .select("id", "text", F.col("own.start").alias("starts"), F.col("own.stop").alias("stops"), *carry)
            .mapInArrow(_removed, with_columns(shape, documents, carry)).withColumnRenamed("id", id_column))
