"""The beginnings that conversations share, as a trie of turns with counts for every node.

Each turn becomes an id of fixed width: a digest of role and text, then the text's length, in big-endian bytes. A
conversation is the string of its ids. Every task puts such strings into an adaptive radix tree, whose nodes change
their layout as they fill and hold paths without branches in one piece. Only depths that end a turn are nodes
of the trie; they leave the task once for all its conversations, however many share them.

Nodes of all tasks are then joined by a digest of their path. Sums over whole subtrees take a number of rounds
that grows with the logarithm of the depth: each node knows its ancestors at 1 to 7 steps, at 8 to 56 and so on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cohortlens.session import new_work_dir

DIGEST, WIDTH = 16, 20  # bytes of a digest, and of a turn's id with its four bytes of length
TOGETHER = 1 << 17  # turns that one tree takes before its nodes leave the task
FEW, MANY = 16, 48  # children up to which a node lists their bytes, and up to which it keeps an index of them
STEPS = 8
ROOT = bytes(DIGEST)


class RadixNode:
    """A path of bytes without branches, and the nodes that continue it, found by their first byte."""

    __slots__ = ("path", "keys", "children", "count", "first", "ends")

    def __init__(self, path: bytes, first: int):
        self.path, self.first, self.count = path, first, 0
        self.keys: bytes | bytearray | None = b""
        self.children: list[RadixNode | None] = []
        self.ends: list[int] = []

    def _place(self, byte: int) -> int:
        """Where the child for this byte stands, -1 if there is none."""
        if self.keys is None:
            return byte if self.children[byte] else -1
        return self.keys.find(byte) if len(self.children) <= FEW else self.keys[byte] - 1

    def child(self, byte: int) -> RadixNode | None:
        place = self._place(byte)
        return None if place < 0 else self.children[place]

    def put(self, child: RadixNode) -> None:
        """Add a child, or replace the one with the same first byte; a full layout makes way for the next."""
        byte = child.path[0]
        place = self._place(byte)
        if place >= 0:
            self.children[place] = child
        elif self.keys is None:
            self.children[byte] = child
        elif len(self.children) == MANY:
            wide: list[RadixNode | None] = [None] * 256
            for one in (*self.children, child):
                wide[one.path[0]] = one
            self.keys, self.children = None, wide
        else:
            self.children.append(child)
            if len(self.children) <= FEW:
                self.keys += bytes([byte])
            elif len(self.children) == FEW + 1:
                self.keys = bytearray(256)
                for k, one in enumerate(self.children):
                    self.keys[one.path[0]] = k + 1
            else:
                self.keys[byte] = len(self.children)


def insert(root: RadixNode, key: bytes, owner: int) -> None:
    """Add a key; owners come in ascending order, so the first at a node is its smallest."""
    node, at = root, 0
    while True:
        node.count += 1
        if at == len(key):
            node.ends.append(owner)
            return
        child = node.child(key[at])
        if child is None:
            child = RadixNode(key[at:], owner)
            node.put(child)
        elif not key.startswith(child.path, at):
            same = next((k for k, (a, b) in enumerate(zip(child.path, key[at:])) if a != b), len(key) - at)
            upper = RadixNode(child.path[:same], child.first)
            upper.count, child.path = child.count, child.path[same:]
            upper.put(child)
            node.put(upper)
            child = upper
        node, at = child, at + len(child.path)


def turn_nodes(root: RadixNode) -> Iterator[tuple]:
    """(node, above, depth, conv_id, n_convs, bytes, ends) for each depth of the tree that ends a turn."""
    ids, key = [ROOT], b""
    waiting = [(root, 0)]
    while waiting:
        node, start = waiting.pop()
        key = key[:start] + node.path
        del ids[start // WIDTH + 1:]
        if node is root:
            yield ROOT, [], 0, node.first, node.count, 0, node.ends
        for depth in range(start // WIDTH + 1, len(key) // WIDTH + 1):
            turn = key[(depth - 1) * WIDTH:depth * WIDTH]
            ids.append(hashlib.blake2b(ids[-1] + turn, digest_size=DIGEST).digest())
            above, scale = [], 1
            while scale <= depth:
                above += [ids[depth - scale * k] for k in range(1, STEPS) if scale * k <= depth]
                scale *= STEPS
            yield (ids[-1], above, depth, node.first, node.count, int.from_bytes(turn[DIGEST:], "big"),
                   node.ends if depth * WIDTH == len(key) else [])
        waiting += [(child, len(key)) for child in node.children if child]


NODE_SHAPE = "node binary, above array<binary>, depth long, conv_id long, n_convs long, bytes long, ends array<long>"
_NODE_TYPES = {"node": pa.binary(), "above": pa.list_(pa.binary()), "depth": pa.int64(), "conv_id": pa.int64(),
               "n_convs": pa.int64(), "bytes": pa.int64(), "ends": pa.list_(pa.int64())}


def _leaving(root: RadixNode) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _NODE_TYPES.values())], names=list(_NODE_TYPES))

    for row in turn_nodes(root):
        rows.append(row)
        if len(rows) == 10_000:
            yield packed()
            rows.clear()
    if rows:
        yield packed()


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees of whole conversations; the turns come in order."""
    root, turns = None, 0
    current, key = None, bytearray()
    for batch in batches:
        for owner, turn in zip(batch["conv_id"].to_pylist(), batch["id"].to_pylist()):
            if owner != current:
                if current is not None:
                    root = root or RadixNode(b"", current)
                    insert(root, bytes(key), current)
                    turns += len(key) // WIDTH + 1
                    if turns >= TOGETHER:
                        yield from _leaving(root)
                        root, turns = None, 0
                current, key = owner, bytearray()
            key += turn or b""
    if current is not None:
        root = root or RadixNode(b"", current)
        insert(root, bytes(key), current)
        yield from _leaving(root)


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one node joined by commas."""
    for batch in batches:
        lists: list[list] = []
        for node, id_ in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if not lists or lists[-1][0] != node:
                lists.append([node, id_, []])
            lists[-1][2].append(str(id_))
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in lists], pa.binary()), pa.array([r[1] for r in lists], pa.int64()),
                                          pa.array([",".join(r[2]) for r in lists], pa.string())], names=["node", "first", "ids"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    if digest:
        yield _digests([(current, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["ended", "ends_sha256"])


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations (conv_id, turn, role, text), the empty one included.

    (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes, ends_sha256): `conv_id` is the smallest
    member, so it names the node together with `depth`. `saved_bytes` is what need not be stored or computed again if
    shared turns of the subtree are kept once. `ends_sha256` is the digest of the ascending ids, joined by commas, of
    conversations that end here. Turns are equal if role and text are; null counts as empty. They count in the order
    of `turn`, a null one first, then of role and a digest of role and text. `conversations` (conv_id) can name some that
    have no turns. Rows with a null conv_id are left out. Ids and turns are integers; a text has less than 4 GB.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    size = F.unhex(F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    ids = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), F.concat(digest, size).alias("id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    (ids.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "id")
     .select("conv_id", "id").mapInArrow(_trees, NODE_SHAPE).write.parquet(f"{folder}/parts"))
    parts = spark.read.parquet(f"{folder}/parts")

    # Many conversations may end at one node: their ids are sorted across tasks and joined in pieces first.
    ends = (parts.select("node", F.explode("ends").alias("conv_id")).repartitionByRange("node", "conv_id")
            .sortWithinPartitions("node", "conv_id").mapInArrow(_id_lists, "node binary, first long, ids string")
            .repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(_id_digests, "ended binary, ends_sha256 string"))

    (parts.groupBy("node").agg(F.first("above").alias("above"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                               F.sum("n_convs").alias("n_convs"), F.first("bytes").alias("bytes")).write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    children = nodes.where("depth > 0").groupBy(F.col("above")[0].alias("parent")).agg(F.count("*").alias("n_children"))
    sums = (nodes.join(children, F.col("node") == F.col("parent"), "left")
            .select("node", "above", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes")))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    level = 0
    while STEPS ** level <= deepest:
        # So far each node has the sums of its descendants within STEPS ** level steps.
        sums.write.parquet(f"{folder}/sums-{level}")
        sums = spark.read.parquet(f"{folder}/sums-{level}")
        below = (sums.select(F.explode(F.slice("above", level * (STEPS - 1) + 1, STEPS - 1)).alias("upper"), "n_leaves", "saved_bytes")
                 .groupBy("upper").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_bytes").alias("more_bytes")))
        sums = (sums.join(below, F.col("node") == F.col("upper"), "left")
                .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)))
                .withColumn("saved_bytes", F.col("saved_bytes") + F.coalesce("more_bytes", F.lit(0)))
                .drop("upper", "more_leaves", "more_bytes"))
        level += 1
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (sums.join(ends, F.col("node") == F.col("ended"), "left").join(parents, F.get("above", F.lit(0)) == F.col("parent"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
