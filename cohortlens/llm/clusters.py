"""Linking rows that share keys, and comparing all rows of a linked group without giant tasks.

A similarity join here has three steps. Rows that share any index key fall into one candidate group
(`groups_by_shared_key`). Each group is cut into tiles, and every pair of tiles is one small task
(`tile_pairs`), so that each pair of rows meets exactly once and a group of any size spreads over the
cluster. The links that the tasks confirm are few per row; `connected_components` joins them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cohortlens.session import shared_root

TILE_ROWS = 2048


def _saved(frame: DataFrame) -> DataFrame:
    shared_root(frame.sparkSession)  # checkpoints need the shared folder
    return frame.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Alternates the large-star and small-star steps until nothing changes: a logarithmic number of
    rounds in practice. Each step takes minima by partial aggregation and joins them back, so a node
    with very many links is no bottleneck. Links with a null end or between equal ends are ignored.
    """
    edges = _saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("a is not null and b is not null and a <> b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
                    .union(edges.select("v", "v").distinct()))
        before = state
        # Large star: every larger neighbour of u points to the smallest node around u.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        # Small star: u and its smaller neighbours point to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = _saved(large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())


def groups_by_shared_key(keys: DataFrame) -> DataFrame:
    """(id, group) of the rows that share a key with another row, directly or through others.

    `keys` holds (id, key). Each key ties its rows to its smallest id, so a key that very many rows
    share gives one link for each of them and not one for each pair.
    """
    shared = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a < z")
    links = keys.join(shared, "key").select("a", F.col("id").alias("b"))
    return connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))


def tile_pairs(groups: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(id, group, tile, left, right): one row for each task that the row takes part in.

    Rows of a group are dealt into tiles of about `tile_rows`; the task (group, left, right) compares
    tile `left` with tile `right`, or one tile with itself.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / F.lit(tile_rows)).cast("int").alias("tiles"))
    dealt = groups.join(sizes, "group").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("id", "group", "tile", F.least("tile", "other").alias("left"),
                    F.greatest("tile", "other").alias("right")))
