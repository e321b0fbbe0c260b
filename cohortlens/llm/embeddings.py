"""Near-duplicate vectors by a pivot-permutation index.

Some of the vectors serve as pivots. Each vector is described by its nearest pivots in order of
nearness; two vectors that point almost the same way have almost the same nearest pivots. Inverted
lists hold the vectors of each label under every set of `SHARED` of their `NEAREST` pivots, so vectors that meet in
a list have a shared-pivot count of at least `SHARED`. Those are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cohortlens.llm.clusters import connected_components, groups_by_shared_key, tile_pairs
from cohortlens.llm.text_arrays import mix
from cohortlens.session import new_work_dir

NEAREST = 8
SHARED = 4
# Vectors of a label that 1024 pivots tell apart: few of them share a list by chance. Chance falls with the third
# power of the number of pivots, so that number, the only sample read to the Spark driver, grows with the third root.
PIVOTS, TOLD_APART = 1024, 50_000
_COMBINATIONS = np.array(list(combinations(range(NEAREST), SHARED)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length-one vectors in double precision; those that cannot be compared are left out."""
    for batch in batches:
        units = []
        for vector in batch["vector"].to_pylist():
            values = np.array([np.nan if v is None else v for v in vector or [np.nan]], np.float64)
            largest = np.abs(values).max(initial=0.0)
            if np.isfinite(largest) and largest > 0:
                values = values / largest  # squares of very large or small numbers stay in range
                units.append((values / np.sqrt(values @ values)).tobytes())
            else:
                units.append(None)
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(units, pa.binary())],
                                         names=["id", "label", "unit"])


def _index_keys(pivots: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_width: dict[int, list[bytes]] = {}
        for pivot in pivots:
            by_width.setdefault(len(pivot), []).append(pivot)
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy().astype(np.uint64)
            widths = np.array([len(u) for u in batch["unit"].to_pylist()])
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                vectors = _matrix(batch["unit"].take(pa.array(rows)))
                own = by_width.get(int(width), [])
                if len(own) > NEAREST:
                    nearness = vectors @ np.frombuffer(b"".join(own), np.float64).reshape(len(own), -1).T
                    nearest = np.argpartition(-nearness, NEAREST, axis=1)[:, :NEAREST].astype(np.uint64)
                    lists = mix(nearest + np.uint64(1))[:, _COMBINATIONS].sum(axis=2)
                else:  # too few pivots to tell vectors apart: all are compared
                    lists = np.zeros((len(rows), 1), np.uint64)
                keys = mix(lists + mix(labels[rows] + np.uint64(int(width) << 32))[:, None])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[rows], keys.shape[1])), pa.array(keys.reshape(-1).view(np.int64))],
                    names=["id", "key"])
    return run


def _compared(min_cosine: float):
    def run(table: pa.Table) -> pa.Table:
        ids, tiles, copies = (table[c].to_numpy() for c in ("id", "tile", "copies"))
        vectors = _matrix(table["unit"].combine_chunks() if table["unit"].num_chunks != 1 else table["unit"].chunk(0))
        counts, component = np.zeros(len(ids), np.int64), np.arange(len(ids))
        linked = vectors @ vectors.T >= min_cosine
        np.fill_diagonal(linked, False)
        if tiles.min() != tiles.max():
            linked &= tiles[:, None] != tiles[None, :]
        counts = linked @ copies
        left, right = np.nonzero(linked)
        while len(left):
            least = component.copy()
            np.minimum.at(least, left, component[right])
            least = np.minimum(least, least[least])
            if (least == component).all():
                break
            component = least
        return pa.table({"id": ids, "links": counts, "other": ids[component]})
    return run


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", min_cosine: float = 0.98) -> DataFrame:
    """(id, n_links, component_id, kept) for every vector.

    Vectors of equal, non-null integer label are linked when the cosine of their angle, in double
    precision, is at least `min_cosine` (0.95 or more: the index is made for that range). Vectors that
    are null, empty, zero or hold a null or non-finite number link with nothing, as do vectors of
    different length. `n_links` counts the ids of other vectors linked directly, equal ones included;
    `component_id` is the smallest id reachable by links. Equal vectors are compared once. Every row comes back
    once: rows that repeat an id and its vector count as one, and different vectors of an id each have their own links.
    A row with a null id is returned unlinked. Ids are integers.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "near-vectors")
    (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                    F.col(vector_column).cast("array<double>").alias("vector"))
     .mapInArrow(_unit_vectors, "id long, label long, unit binary").write.parquet(f"{folder}/units"))
    units = spark.read.parquet(f"{folder}/units")
    (units.where("id is not null and label is not null and unit is not null")
     .groupBy("label", "unit").agg(F.min("id").alias("first"), F.count_distinct("id").alias("copies"))
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")

    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    pivots = int(PIVOTS * max(1.0, most / TOLD_APART) ** (1 / 3))
    pivots = [row.unit for row in distinct.orderBy(F.xxhash64("unit"), "id").select("unit").limit(pivots).collect()]
    keys = distinct.select("id", "label", "unit").mapInArrow(_index_keys(pivots), "id long, key long")
    compared = (tile_pairs(groups_by_shared_key(keys)).join(distinct.select("id", "unit", "copies"), "id")
                .groupBy("group", "left", "right")
                .applyInArrow(_compared(min_cosine), "id long, links long, other long")).checkpoint()
    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("other").alias("b")))

    linked = distinct.join(components, F.col("id") == F.col("node")).select("id", "first", "component")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "component").select("id", "component_id")
    classes = (distinct.join(counts, "id", "left").join(named, "id", "left")
               .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "first").alias("component_id")))
    known = F.col("id").isNotNull()  # such a row has no links of its own
    return (units.join(classes, ["label", "unit"], "left")
            .select(F.col("id").alias(id_column), F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                    F.when(known, F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))
