"""The trie of turns against plain dictionaries of prefixes, on made-up conversations."""

import hashlib
import random

from cohortlens.llm.prefix_trie import RadixNode, insert, shared_prefixes, turn_nodes

SHAPE = "conv_id long, turn long, role string, text string, depth string"


def counted(conversations):
    """The expected rows from lists of (role, text) by conversation."""
    members = {}
    for id_, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(id_)
    found = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        parents = [p[:-1] for p in members if p]
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(path))))
        found.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), parents.count(path),
                      sum(p not in parents for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: r[:2])


def test_nodes_match_plain_prefixes(spark):
    chance = random.Random(2)
    conversations = {}
    for id_ in [*range(-3, 160), 400]:
        begin = conversations[chance.choice(list(conversations))] if conversations and chance.random() < 0.7 else []
        begin = begin[:chance.randint(0, len(begin))]
        conversations[id_] = begin + [(chance.choice(["user", "assistant", ""]), chance.choice(["é", "", "a", "b", "a longer text"]))
                                      for _ in range(chance.choice([0, 1, 2, 3, 12]))]
    conversations[500] = [("user", f"{k}") for k in range(70)]
    conversations[501] = conversations[500][:65] + [("user", "other")]
    conversations |= {600 + k: conversations[500] for k in range(30)}
    rows = [(id_, None if k == 0 else k, role or None, text or None, "x") for id_, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")
    table = spark.createDataFrame([*rows, (None, 1, "user", "left out", "x")], SHAPE).repartition(6)
    assert sorted(map(tuple, shared_prefixes(table, ids).collect()), key=lambda r: r[:2]) == counted(conversations)


def test_the_tree_finds_keys_in_every_layout():
    chance = random.Random(3)
    for fanout in (3, 16, 17, 48, 49, 256):
        heads = chance.sample(range(256), fanout)
        keys = [bytes([h]) + bytes(19) + chance.choice([b"", bytes(20), bytes(19) + b"x"]) for h in heads * 3]
        root = RadixNode(b"", 0)
        for owner, key in enumerate(keys):
            insert(root, key, owner)
        ends = sorted((end, depth, first) for _, _, depth, first, _, _, found in turn_nodes(root) for end in found)
        assert [e[0] for e in ends] == list(range(len(keys)))
        assert all(depth == len(keys[end]) // 20 and keys[first].startswith(keys[end]) for end, depth, first in ends)
        assert sum(depth == 1 for _, _, depth, *_ in turn_nodes(root)) == fanout


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SHAPE)
    assert shared_prefixes(empty).count() == shared_prefixes(empty, empty).count() == 0
