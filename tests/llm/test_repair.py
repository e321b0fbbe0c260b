"""Conversation repair against a search of all edits, on made-up short conversations."""

import hashlib
import heapq
import random
import re

import numpy as np
from cohortlens.llm import repair
from cohortlens.llm.repair import conversation_digests, repair_conversations

SHAPE = "conv_id long, turn long, role string, text string, audit string"


def searched(rows):
    """The cheapest repair of (role, text) rows by trying edits in order of cost, then of letters."""
    seen, faults = set(), []
    for role, text in rows:
        solid = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, row, turns = heapq.heappop(heap)
        roles = "".join(r[:1] if r else " " for r, _ in turns)
        if row == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, turns, faults
        if (row, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((row, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", row, (*turns, (role, ""))))
        if row < len(rows):
            (role, text), fault = rows[row], faults[row]
            heapq.heappush(heap, (cost + 2, audit + "D", row + 1, turns))
            if fault in ("", "truncated"):
                more = 5 if fault else 0
                heapq.heappush(heap, (cost + more, audit + "K", row + 1, (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, audit + "R", row + 1, (*turns, (new, text))))


def made_up(count, longest, seed):
    chance = random.Random(seed)
    rows = []
    for conversation in range(count):
        for turn in range(chance.randint(1, longest)):
            text = chance.choice(["Yes.", "No!", "Why?", "so", "", " \n", "A b.  \n", "c. d", "é。", f"{turn}.", f"{turn + 1}!", f"{turn}?"])
            role = chance.choice(["system", "user", "assistant", "user", "assistant", "tool", "", "User"])
            rows.append((conversation, turn if chance.random() < 0.9 else turn + 7, role, text, "x"))
    return rows


def test_repairs_are_the_cheapest_and_least(spark, monkeypatch):
    monkeypatch.setattr(repair, "TOGETHER", 50)
    rows = made_up(300, 9, 1) + [(None, None, None, None, None), (None, 1, "user", "Hm.", None), (900, None, "user", "Null first.", "x"),
                                 (900, 0, "assistant", "Then this.", "x"), (901, 3, "user", None, "x"), (901, 3, "user", None, "x")]
    audits, repaired = repair_conversations(spark.createDataFrame(rows, SHAPE).repartition(5))
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired).collect()}
    turns = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r for r in audits.collect()}
    assert len(found) == 303 and found[900].audit == "KK" and found[901].audit == "DD" and found[None].audit == "DD"
    checked = 0
    for conversation in range(300):
        own = [r for r in rows if r[0] == conversation]
        numbers = [r[1] for r in own]
        if len(set(numbers)) < len(numbers):
            continue  # the order of equal turns goes by digests
        own = [(r[2], r[3]) for r in sorted(own, key=lambda r: r[1])]
        cost, audit, result, faults = searched(own)
        got = found[conversation]
        assert (got.cost, got.audit) == (cost, audit) and tuple(turns.get(conversation, ())) == result
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(own, own[1:])]
        assert got.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        whole = "\n".join(f"{r}:{t}" for r, t in result)
        assert digests.get(conversation) == (hashlib.sha256(whole.encode()).hexdigest() if result else None)
        checked += 1
    assert checked > 100


def test_long_conversations_are_repaired_in_pieces(monkeypatch):
    codes = np.random.default_rng(5).integers(0, 16, 3000)
    (audit,), (state,), (cost,) = repair.least_audits(codes, np.array([3000]))
    monkeypatch.setattr(repair, "PIECE", 64)
    assert repair._long_audit(codes) == (audit + repair.MISSING[state], cost)


def test_no_conversations(spark):
    audits, repaired = repair_conversations(spark.createDataFrame([], SHAPE))
    assert audits.count() == repaired.count() == conversation_digests(repaired).count() == 0
