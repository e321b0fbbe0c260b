"""Exact search for the vectors with the largest integer products, by multi-resolution segment statistics.

Each vector is cut into segments, and each segment is described by its mean and its deviation. From these
alone follows how near two vectors can be at most, and so how large their product can be. Coarse segments are
tried first, finer ones for what they leave, and products are computed only for the pairs that could still
enter a query's best. Nothing is approximate: a pair is left out only if its bound is below `k` found scores.

Queries are sent to the tasks in batches of bounded size; every task passes once over its own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from cohortlens.session import new_work_dir

SEGMENTS = (16, 4, 2)  # numbers in a segment, from coarse to fine
BATCH_BYTES = 8 << 20  # of query vectors sent to the tasks at once
BLOCK_PAIRS = 1 << 20  # pairs of query and vector looked at together
NONE = np.iinfo(np.int64).min  # the score of an empty place


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, ids, matrix) of the usable vectors, each number turned into whole steps of 1 / scale."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        numbers = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    ends = np.cumsum(sizes)
    unusable = np.concatenate([[0], np.cumsum(~np.isfinite(numbers))])
    usable = (sizes > 0) & (unusable[ends] == unusable[ends - sizes]) & ids.is_valid().to_numpy(zero_copy_only=False)
    for length in np.unique(sizes[usable]):
        rows = np.flatnonzero(usable & (sizes == length))
        matrix = numbers[(ends - length)[rows][:, None] + np.arange(length)]
        yield int(length), ids.take(pa.array(rows)).to_numpy(), matrix


def segment_statistics(vectors: np.ndarray, size: int) -> np.ndarray:
    """Means and deviations of the segments, weighted so that their product bounds that of the vectors."""
    starts = np.arange(0, vectors.shape[1], size)
    counts = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / counts
    off = vectors - np.repeat(means, counts, axis=1)
    return np.concatenate([means * np.sqrt(counts), np.sqrt(np.add.reduceat(off * off, starts, axis=1))], axis=1)


class BestProducts:
    """The `k` largest products of each query with the vectors seen so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = np.full((len(ids), k), NONE)
        self.found = np.zeros((len(ids), k), np.int64)
        self.largest = np.abs(vectors).max(initial=0)
        self.exact_bounds = self.largest < 2.0 ** 53  # larger numbers would overflow the statistics
        self.statistics = [segment_statistics(vectors, s) for s in SEGMENTS] if self.exact_bounds else []
        self.norms = np.sqrt((vectors * vectors).sum(axis=1)) if self.exact_bounds else None

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, BLOCK_PAIRS // len(self.ids))
        for first in range(0, len(ids), step):
            self._add_block(ids[first:first + step], vectors[first:first + step])

    def _add_block(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        open_ = self.ids[:, None] != ids[None, :]
        least = self.scores[:, -1]
        whole = self.largest * np.abs(vectors).max() * vectors.shape[1] < 2.0 ** 53  # products are exact as doubles
        if whole and (least > NONE).any():
            slack = 1e-9 * self.norms[:, None] * np.sqrt((vectors * vectors).sum(axis=1))[None, :]
            for size, own in zip(SEGMENTS, self.statistics):
                open_ &= own @ segment_statistics(vectors, size).T + slack >= least[:, None]
        query, row = np.nonzero(open_)
        if not len(query):
            return
        if not whole:
            products = np.array([[int(x) for x in v] for v in self.vectors], object) @ \
                np.array([[int(x) for x in v] for v in vectors], object).T
            scores = np.clip(products[query, row], NONE + 1, -(NONE + 1)).astype(np.int64)
        elif len(query) * 16 > open_.size:  # most pairs are open: one matrix product is quicker
            scores = (self.vectors @ vectors.T)[query, row].astype(np.int64)
        else:
            scores = np.concatenate([np.einsum("ij,ij->i", self.vectors[query[i:i + 65536]], vectors[row[i:i + 65536]])
                                     for i in range(0, len(query), 65536)]).astype(np.int64)
        better = scores >= least[query]
        self._keep(query[better], ids[row[better]], scores[better])

    def _keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        held, place = np.nonzero(self.scores > NONE)
        query = np.concatenate([held, query])
        ids = np.concatenate([self.found[held, place], ids])
        scores = np.concatenate([self.scores[held, place], scores])
        order = np.lexsort((~scores, ids, query))  # of several rows of an id the best counts
        order = order[np.append(True, (np.diff(query[order]) != 0) | (np.diff(ids[order]) != 0))[:len(order)]]
        order = order[np.lexsort((ids[order], ~scores[order], query[order]))]
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < self.k
        self.scores[query[top], rank[top]] = scores[top]
        self.found[query[top], rank[top]] = ids[top]


def _searched(queries, k: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {length: BestProducts(ids, vectors, k) for length, ids, vectors in queries.value}
        for batch in batches:
            for length, ids, vectors in whole_vectors(batch["id"], batch["vector"], scale):
                if length in best:
                    best[length].add(ids, vectors)
        for part in best.values():
            query, place = np.nonzero(part.scores > NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (part.ids[query], part.found[query, place], part.scores[query, place])],
                names=["query_id", "vec_id", "score"])
    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` vectors with the largest product for each query, all if fewer.

    Every number x counts as floor(scale * x), so scores are whole numbers; ties go to the smaller id. A
    query never finds its own id. Vectors that are null or empty, or hold a null or non-finite number, take no
    part, nor do rows with a null id; only vectors of equal length are compared. Of rows that share an id the
    best score counts. Scores beyond 64 bits become the largest or smallest number there is. Ids are integers.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vector-search")
    shape = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")]
    source, asked = vectors.select(*shape), queries.select(*shape).where("id is not null").distinct()
    asked.write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    size = asked.agg(F.sum(F.size("vector").cast("long") * 8 + 8)).first()[0] or 0
    parts = size // BATCH_BYTES + 1
    for part in range(parts):
        batch = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().combine_chunks()
        held = [item for chunk in batch.to_batches() for item in whole_vectors(chunk["id"], chunk["vector"], scale)]
        sent = spark.sparkContext.broadcast(held)
        source.mapInArrow(_searched(sent, k, scale), "query_id long, vec_id long, score long").write.parquet(f"{folder}/found-{part}")
        sent.destroy()
    found = spark.read.parquet(*[f"{folder}/found-{part}" for part in range(parts)])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
