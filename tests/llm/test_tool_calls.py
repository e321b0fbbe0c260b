"""Tool calls against a plain walk over small made-up calls."""

import json
import random

from cohortlens.llm.tool_calls import call_steps, link_tool_calls

CALLS = "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>, content string"
RESULTS = "conv_id long, call_id string, content string, turn long"
TOOLS = "tool string, parameter string, type string, required boolean"


def plain_steps(needs):
    """Steps by repeated passes; calls in or behind a circle stay out."""
    steps = {}
    while True:
        ready = {c: 1 + max((steps[n] for n in wanted if n in needs), default=-1) for c, wanted in needs.items()
                 if c not in steps and all(n in steps for n in wanted if n in needs)}
        if not ready:
            return steps
        steps |= ready


def steps_of(spark, conversations):
    rows = [(conv, call, sorted(wanted)) for conv, needs in conversations.items() for call, wanted in needs.items()]
    return {(r.conv_id, r.call_id): r.step for r in call_steps(
        spark.createDataFrame(rows, "conv_id long, call_id string, needs array<string>")).collect()}


def test_steps_equal_a_plain_walk(spark):
    chance = random.Random(5)
    conversations = {
        1: {f"c{k}": {f"c{k - 1}"} if k else set() for k in range(1000)},  # a long chain
        2: {"a": {"c"}, "b": {"a"}, "c": {"b"}, "d": {"a"}, "e": {"d", "f"}, "f": set(), "g": {"g"}, "h": {"gone"}},  # circles
        **{k: {f"c{i}": {f"c{chance.randrange(i)}" for _ in range(chance.choice((0, 1, 1, 1, 2)))} if i else set() for i in range(25)}
           for k in range(3, 9)},
    }
    want = {(conv, call): step for conv, needs in conversations.items() for call, step in plain_steps(needs).items()}
    assert steps_of(spark, conversations) == want


def test_every_call_and_every_result_is_kept(spark):
    calls = [(1, 0, "a", "find", '{"q":"x"}', None, "?"), (1, 1, "b", "find", "{}", ["a"], "?"), (1, 2, "a", "find", '{"q":"y"}', None, "?"),
             (1, 2, "a", "find", '{"q":"y"}', None, "?"), (None, 3, "n", "find", '{"q":"z"}', None, "?"), (1, 4, None, None, None, None, "?")]
    results = [(1, "a", "one", 9), (1, "a", "two", 9), (1, "a", "two", 9), (1, "lost", "three", 9), (None, "n", None, 9), (2, "a", "four", 9)]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS),
                            spark.createDataFrame([("find", "q", "string", True)], TOOLS)).collect()
    orphan, again = ["result without a call"], ["repeated id"]
    got = sorted(((r.conv_id, r.call_id, r.turn, r.step, r.problems, r.has_result, json.loads(r.record)["result"]) for r in found), key=str)
    assert got == sorted([
        (1, "a", 0, 0, [], True, "one"), (1, "a", 0, 0, [], True, "two"), (1, "a", 0, 0, [], True, "two"),
        (1, "a", 2, 0, again, False, None), (1, "a", 2, 0, again, False, None), (1, "b", 1, 1, ["missing: q"], False, None),
        (1, "lost", None, None, orphan, True, "three"), (None, "n", None, None, orphan, True, None), (2, "a", None, None, orphan, True, "four"),
        (None, "n", 3, None, [], False, None), (1, None, 4, None, ["unknown tool"], False, None)], key=str)


def test_empty_tables_give_no_records(spark):
    calls, results, tools = (spark.createDataFrame([], schema) for schema in (CALLS, RESULTS, TOOLS))
    assert link_tool_calls(calls, results, tools).collect() == []
