"""Vector search against a plain comparison of every query with every vector."""

import math

import numpy as np
from cohortlens.llm import vector_search
from cohortlens.llm.vector_search import largest_products

SHAPE = "vec_id long, embedding array<double>, score string"


def compared(rows, queries, k):
    whole = lambda v: [math.floor(256 * x) for x in v] if v and all(x is not None and math.isfinite(x) for x in v) else None
    vectors = [(i, whole(v)) for i, v, _ in rows if i is not None and whole(v)]
    found = []
    for query in {i for i, v in vectors if i in queries}:
        best = {}
        for own in (v for i, v in vectors if i == query):
            for i, v in vectors:
                if i != query and len(v) == len(own):
                    score = min(max(sum(a * b for a, b in zip(own, v)), 1 - 2 ** 63), 2 ** 63 - 1)
                    best[i] = max(best.get(i, score), score)
        ranked = sorted(best.items(), key=lambda item: (-item[1], item[0]))[:k]
        found += [(query, rank + 1, i, score) for rank, (i, score) in enumerate(ranked)]
    return sorted(found)


def searched(spark, rows, queries, k=5):
    table = spark.createDataFrame(rows, SHAPE)
    return sorted(map(tuple, largest_products(table, table.where(table.vec_id.isin(queries)), k).collect()))


def test_search_finds_the_largest_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_PAIRS", 400)  # several blocks a task
    monkeypatch.setattr(vector_search, "BATCH_BYTES", 900)  # several batches of queries
    random = np.random.default_rng(4)
    base = random.normal(size=(300, 11))
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(base)]
    rows += [(k + 400, rows[k][1], None) for k in range(40)]  # ties
    rows += [rows[7], rows[7], (8, rows[9][1], "x"), (None, rows[1][1], "x"), (500, None, "x"), (501, [], "x"),
             (502, [None] + rows[0][1][1:], "x"), (503, [math.inf] * 11, "x"), (504, [math.nan] * 11, "x"),
             (505, [1.0, 2.0], "x"), (506, [0.5, -2.0], "x"), (507, [0.0] * 11, "x")]
    queries = [0, 7, 8, 30, 407, 500, 502, 503, 505, 507, 999]
    found = searched(spark, rows, queries)
    assert found == compared(rows, queries, 5)
    assert [r[0] for r in found].count(505) == 1


def test_search_of_huge_numbers_and_of_nothing(spark):
    rows = [(0, [1e300, 1.0], "x"), (1, [1e300, 0.0], "x"), (2, [-1e300, 5.0], "x"), (3, [1e9, 1e9], "x"), (4, [3.0, 2.0], "x")]
    assert searched(spark, rows, [0, 3, 4], 3) == compared(rows, [0, 3, 4], 3)
    assert searched(spark, rows, []) == []
    assert spark.createDataFrame([], SHAPE).transform(lambda t: largest_products(t, t)).count() == 0
