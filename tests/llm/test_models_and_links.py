"""Toxicity on held-out texts, links of vectors and of tool calls, on small made-up tables."""

import json
import random

import numpy as np
from rows import documents

from cohortlens.llm.embeddings import near_duplicate_vectors
from cohortlens.llm.tool_calls import link_tool_calls
from cohortlens.llm.toxicity import fit_toxicity, score_toxicity


def test_toxicity_is_found_in_unseen_texts(spark):
    chance = random.Random(1)
    plain, toxic = [f"word{k}" for k in range(300)], ["badone", "badtwo"]  # stand-ins for real insults
    rows = []
    for k in range(900):
        words = chance.choices(plain, k=40)
        if k % 4 == 0:
            words[chance.randrange(40)] = chance.choice(toxic)
        rows.append(" ".join(words))
    table = documents(spark, [*rows, None, ""])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(700)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(table, fit_toxicity(table, labels)).collect()}
    right = [(found[k] >= 0.5) == (k % 4 == 0) for k in range(700, 900)]
    assert np.mean(right) > 0.95 and found[900] == found[901] < 0.5
    unlabelled = score_toxicity(table, fit_toxicity(table, labels.limit(0)))
    assert unlabelled.where("score > 0.01").count() == 0


def test_vectors_are_linked_within_their_label(spark):
    random_ = np.random.default_rng(2)
    base = random_.normal(size=(40, 16))
    vectors = [*base, *(base[:5] + 0.01 * random_.normal(size=(5, 16))), base[0], base[0] * 3, np.zeros(16), np.full(16, np.nan)]
    rows = [(k, [float(x) for x in v], k % 2 if k < 40 else (k - 40) % 2 if k < 45 else 0, "x") for k, v in enumerate(vectors)]
    rows += [(90, None, 0, "x"), (91, [], 0, "x"), (92, [None, 1.0], 0, "x"), (93, rows[0][1], None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows)
    assert [found[k] for k in (0, 40, 45, 46)] == [(3, 0, True), (3, 0, False), (3, 0, False), (3, 0, False)]
    assert found[41] == (1, 1, False)
    assert all(found[k] == (0, k, True) for k in (20, 47, 48, 90, 91, 92, 93))


def test_vectors_equal_a_comparison_of_all_pairs(spark):
    random_ = np.random.default_rng(6)
    base = random_.normal(size=(1500, 24))
    near = base[random_.integers(0, 300, 900)] + 0.12 * random_.normal(size=(900, 24))
    vectors = np.concatenate([base, near, base[:20]])
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    rows += [rows[3], rows[3], rows[1500], (4, rows[5][1], 1)]  # repeated rows, and an id with two vectors
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :]) & (ids[:, None] != ids[None, :])
    component = ids.copy()
    same = linked | ((ids[:, None] == ids[None, :]) & (labels[:, None] == labels[None, :]) & (units @ units.T > 1 - 1e-12))
    while (least := np.where(same, component[None, :], 1 << 40).min(axis=1)).tolist() != component.tolist():
        component = least
    expected = sorted((int(i), len(set(ids[row])), int(c)) for i, row, c in zip(ids, linked, component))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found = sorted((r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect())
    assert len(found) == len(expected) and sum(n for _, n, _ in expected) > 1000
    assert np.mean([a == b for a, b in zip(found, expected)]) > 0.98  # the index may miss a few links
    assert sum(n for _, n, _ in found) > 0.98 * sum(n for _, n, _ in expected)


def test_tool_calls_become_ordered_records(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "find", '{"n": 1, "b": [1, {"z": 1, "a": "é"}]}', [], "x"), (1, 2, "b", "find", '{"n": "1"}', ["a", None, "none"], "x"),
        (1, 3, "c", "other", "no JSON", ["b"], "x"), (1, 4, "d", "find", None, ["e"], "x"), (1, 5, "e", "find", "{}", ["d"], "x"),
        (None, 1, None, None, "{}", None, "x")],
        "conv_id long, turn int, call_id string, tool string, arguments string, needs array<string>, content string")
    results = spark.createDataFrame([(1, "a", "two"), (1, "a", "one"), (1, "b", 'say "x"\n')], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("find", "n", "integer", True), ("find", "b", None, False)], "tool string, parameter string, type string, required boolean")
    rows = link_tool_calls(calls, results, schemas).collect()
    found = {r.call_id: r for r in rows}
    assert sorted(r.record for r in rows if r.call_id == "a") == [
        f'{{"arguments":{{"b":[1,{{"a":"é","z":1}}],"n":1}},"id":"a","name":"find","result":"{text}"}}' for text in ("one", "two")]
    assert json.loads(found["b"].record)["result"] == 'say "x"\n'
    assert [found[k].step for k in "abcde"] == [0, 1, 2, None, None] and found[None].step is None
    assert found["a"].problems == [] and found["b"].problems == ["wrong type: n"] and found["c"].problems == ["unknown tool"]
    assert found["e"].problems == ["missing: n"] and found["d"].problems == ["arguments are no JSON object"]
