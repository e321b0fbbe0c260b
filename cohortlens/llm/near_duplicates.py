"""Near-duplicate documents by min-hash signatures and a multi-index Hamming join.

Each document's set of word shingles gets a signature of `PARTS * PART_SIZE` min-hash values cut to
16 bits. Two signatures that differ in at most `2 * PARTS - 1` values have, by the pigeonhole
principle, a part with at most one difference. So each part is indexed once for every value left out:
rows that share such a key are candidates, which covers every pair under that distance (at a
similarity of 0.85 some 6 of 42 values differ, and a pair is missed about 3 times in 100,000).
Candidates are then compared by signature distance and confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cohortlens.llm.clusters import connected_components, groups_by_shared_key, tile_pairs
from cohortlens.llm.text_arrays import mix, row_of, text_slices, with_columns, word_hashes
from cohortlens.session import new_work_dir

PARTS = 7
PART_SIZE = 6
VALUES = PARTS * PART_SIZE
# Signatures that differ in more values than this are not compared on their sets: at a similarity of
# 0.8 the mean is 8.4 and the standard deviation 2.6.
FAR_APART = 22

_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, the rows' distinct shingle hashes, each row's range of them.

    Fewer words than a shingle count as one shingle; no words give an empty set.
    """
    for first, data, offsets in text_slices(texts):
        hashes, ranges = word_hashes(data, offsets)
        counts = np.diff(ranges)
        shingles = np.zeros(len(hashes), np.uint64)
        for k in range(min(words, len(hashes))):
            shingles[:len(hashes) - k] += mix(hashes[k:] + np.uint64(k))
        short = (counts > 0) & (counts < words)
        last = np.maximum(ranges[1:] - words + 1, ranges[:-1])
        keep = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(keep, ranges[:-1], 1)
        np.add.at(keep, last, -1)
        valid = np.cumsum(keep[:-1]) > 0
        for row in np.flatnonzero(short):
            start, stop = ranges[row], ranges[row + 1]
            parts = mix(hashes[start:stop] + np.arange(stop - start, dtype=np.uint64))
            shingles[start] = mix(parts.sum(keepdims=True) + np.uint64(stop - start))[0]
            valid[start] = True
        rows, shingles = row_of(ranges)[valid], mix(shingles[valid])
        order = np.lexsort((shingles, rows))
        rows, shingles = rows[order], shingles[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])
        rows, shingles = rows[new], shingles[new]
        yield first, shingles, np.searchsorted(rows, np.arange(len(offsets)))


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, ranges in shingle_sets(batch["text"], words):
                counts = np.diff(ranges)
                full = np.flatnonzero(counts)
                signature = np.zeros((len(counts), VALUES), np.uint16)
                content = np.zeros((2, len(counts)), np.uint64)
                if len(full):
                    starts = ranges[full]
                    for k, multiplier in enumerate(_MULTIPLIERS):
                        least = np.minimum.reduceat(shingles * multiplier, starts)
                        signature[full, k] = mix(least) >> np.uint64(48)
                    content[0, full] = np.add.reduceat(shingles, starts)
                    content[1, full] = np.add.reduceat(mix(shingles), starts)
                part = batch.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array(counts.astype(np.int64)),
                    pa.array(content[0].view(np.int64)), pa.array(content[1].view(np.int64)),
                    pa.array([row.tobytes() for row in signature], pa.binary()), *part.columns[2:]],
                    names=["id", "n_shingles", "content_a", "content_b", "signature", *part.schema.names[2:]])
    return run


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key for each part of a signature and each value of it that is left out."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
        place = np.arange(VALUES, dtype=np.uint64) << np.uint64(16)
        hashed = mix(values.astype(np.uint64) + place + np.uint64(1))
        parts = hashed.reshape(-1, PARTS, PART_SIZE)
        keys = mix(parts.sum(axis=2, keepdims=True) - parts + np.arange(VALUES, dtype=np.uint64).reshape(PARTS, PART_SIZE))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch["id"].to_numpy(), VALUES)), pa.array(keys.reshape(-1).view(np.int64))],
            names=["id", "key"])


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, ranges in shingle_sets(batch["text"], words):
                part = batch.slice(first, len(ranges) - 1)
                sets = [shingles[a:b].tobytes() for a, b in zip(ranges[:-1], ranges[1:])]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.large_binary())], names=["id", "shingles"])
    return run


def links_between(sets: list[np.ndarray], signatures: np.ndarray, tiles: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Confirmed links that join up the rows of one task; pairs already joined up are not compared.

    With two tiles present only pairs across them count. Each row is compared with all others at once:
    its shingles are marked, and the marks that other rows meet are counted.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marks = np.zeros(int(local.max()) + 1 if len(local) else 1, bool)
    joined = np.arange(count)
    across = tiles.min() != tiles.max()
    links = []
    # Rows near the middle of the group first: they join most others up at once.
    centre = np.array([np.bincount(column).argmax() for column in signatures.T], signatures.dtype)
    order = np.argsort((signatures != centre).sum(axis=1), kind="stable")
    waiting = np.ones(count, bool)
    for row in order:
        waiting[row] = False
        near = waiting & (joined != joined[row])
        if across:
            near &= tiles != tiles[row]
        others = np.flatnonzero(near)
        small, large = np.minimum(sizes[others], sizes[row]), np.maximum(sizes[others], sizes[row])
        others = others[100 * small >= percent * large]
        others = others[(signatures[others] != signatures[row]).sum(axis=1) <= FAR_APART]
        if not len(others):
            continue
        marks[local[starts[row]:starts[row + 1]]] = True
        lengths = sizes[others]
        at = np.repeat(starts[others] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        common = np.add.reduceat(marks[local[at]].astype(np.int64), np.concatenate([[0], np.cumsum(lengths)[:-1]]))
        marks[local[starts[row]:starts[row + 1]]] = False
        for other in others[100 * common >= percent * (lengths + sizes[row] - common)]:
            if joined[other] != joined[row]:
                joined[joined == joined[other]] = joined[row]
                links.append((int(row), int(other)))
    return links


def _confirmed(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)
        links = links_between(sets, signatures, table["tile"].to_numpy(), percent)
        ids = table["id"].to_numpy()
        rows = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[rows[:, 0]], "b": ids[rows[:, 1]]})
    return run


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, min_percent: int = 80, carry: Sequence[str] = ()) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    Documents are linked when their sets of lower-cased word shingles have a Jaccard similarity of at
    least `min_percent` / 100 (0.8 or more: the index is made for that range). `component_id` is the
    smallest id reachable by links; `kept` marks that document. A null or blank text has an empty set
    and links with nothing. A row with a null id is returned with a null component and is kept. Equal
    sets are compared once, whatever their number. Ids are integers. The columns in `carry` come back with their
    row; their names must differ from all names used here.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    shape = "id long, n_shingles long, content_a long, content_b long, signature binary"
    (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), *[F.col(c) for c in carry])
     .mapInArrow(_signatures(shingle_words), with_columns(shape, documents, carry)).write.parquet(f"{folder}/signatures"))
    signed = spark.read.parquet(f"{folder}/signatures")

    content = ["n_shingles", "content_a", "content_b"]
    full = signed.where("n_shingles > 0 and id is not null")
    firsts = full.groupBy(*content).agg(F.min(F.struct("id", "signature")).alias("first"), F.max("id").alias("last"))
    firsts.select(*content, "first.*", "last").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    keys = distinct.select("id", "signature").mapInArrow(_index_keys, "id long, key long")
    tasks = tile_pairs(groups_by_shared_key(keys))
    sets = (texts.join(tasks.select("id").distinct(), "id", "left_semi")
            .mapInArrow(_sets(shingle_words), "id long, shingles binary"))
    links = (tasks.join(sets.join(distinct.select("id", "signature"), "id"), "id")
             .groupBy("group", "left", "right").applyInArrow(_confirmed(min_percent), "a long, b long"))
    components = connected_components(links)

    classes = (distinct.join(components, distinct["id"] == components["node"], "left")
               .where("component is not null or last > id")
               .select(*content, F.coalesce("component", "id").alias("component_id")))
    found = signed.join(classes, content, "left")
    return found.select(F.col("id").alias(id_column), "n_shingles",
                        F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), "id").alias("component_id"),
                        *carry).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
