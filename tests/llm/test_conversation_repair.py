"""Conversation repair against a search through all edits."""

import hashlib
import itertools

import numpy as np
import pytest

from cardwatch.llm.conversation_repair import cheapest_edits, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def cheapest_by_trying_all(turns):
    """(cost, edits) by Dijkstra's idea without any bound: all plans, grown letter by letter, cheapest first."""
    plans, done = [(0, "", 0, "")], set()  # cost, edits, turns used, last role
    while True:
        plans.sort()
        cost, edits, at, last = plans.pop(0)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        speaks = "a" if last == "u" else "u"
        plans.append((cost + 2, edits + "I", at, speaks))
        if at < len(turns):
            plans.append((cost + 3, edits + "D", at + 1, last))
            turn = turns[at]
            if turn != "x":
                cut, role = (turn.isupper() or turn == "!"), turn.lower()
                plans.append((cost + 2 + cut, edits + "R", at + 1, speaks))
                if role == speaks or (role == "s" and last == ""):
                    plans.append((cost + cut, edits + "K", at + 1, role))


def test_edits_are_the_cheapest_and_least():
    for length in range(5):
        for turns in map("".join, itertools.product("suaxSUA!", repeat=length)):
            assert cheapest_edits(turns) == cheapest_by_trying_all(turns), turns
    rng = np.random.default_rng(3)
    for _ in range(300):
        turns = "".join(rng.choice(list("suuaaxUA?"), rng.integers(5, 40)))
        assert cheapest_edits(turns) == cheapest_by_trying_all(turns), turns


def _by_hand(rows):
    """The report's row for one conversation, in plain Python; ``rows`` in order."""
    seen, codes, faults, space = set(), "", dict.fromkeys(("blank", "duplicate", "truncated"), 0), " \t\n\v\f\r"
    for _, _, role, text in rows:
        role, text = role or "", text or ""
        fault = "blank" if not text.strip(space) else "duplicate" if (role, text) in seen else "" if text.strip(space)[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.update({fault: faults[fault] + 1} if fault else {})
        known = role[:1] if role[:1] in ("s", "u", "a") else "?"
        codes += "x" if fault in ("blank", "duplicate") else (known.upper() if known != "?" else "!") if fault else known
    cost, edits = cheapest_by_trying_all(codes)
    out, left = [], list(rows)
    for edit in edits:
        speaks = "assistant" if out and out[-1][0].startswith("u") else "user"
        _, _, role, text = left.pop(0) if edit != "I" else (None, None, None, "")
        if edit != "D":
            out.append((role if edit == "K" else speaks, text))
    numbers = [t for _, t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [(r or "")[:1] for _, _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    return (gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()), out


def test_report_on_damaged_conversations(spark):
    # made-up turns
    rng = np.random.default_rng(5)
    rows = []
    for conv in range(60):
        turn = 0
        for _ in range(rng.integers(1, 12) if conv else 900):  # the first one is searched in several segments
            turn += int(rng.integers(1, 3))
            rows.append((conv, turn, str(rng.choice(["user", "assistant", "system", "tool"], p=[0.45, 0.45, 0.05, 0.05])), str(rng.choice(["Yes.", "No!", " ", "cut off", f"Say {turn}.", "Ends \n"]))))
    rows += [(100, None, "user", "Before all."), (100, 7, None, None), (100, 7, "assistant", "é" * 50_000 + "."), (101, None, None, None)]
    turns = spark.createDataFrame(rows[::-1], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in repair_report(turns).collect()}
    after = {}
    for r in repaired_turns(turns, plan_repairs(turns)).orderBy("conv_id", "turn").collect():
        after.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(found) == 62
    for conv, own in itertools.groupby(rows, key=lambda r: r[0]):
        report, out = _by_hand(list(own))
        assert found[conv] == report
        assert after.get(conv, []) == out


def test_no_conversations_and_clashing_names(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    turns = spark.createDataFrame([(1, 0, "user", "Hello.", 5, "x"), (1, 1, "assistant", "Hello.", 5, "x")], SCHEMA + ", cost int, edits string")
    assert [(r.cost, r.edits) for r in plan_repairs(turns).collect()] == [(0, "KK")]


@pytest.mark.parametrize("text", ["", None, "  "])
def test_repeated_blank_turns_all_go(spark, text):
    rows = plan_repairs(spark.createDataFrame([(1, 0, "user", text)] * 3, SCHEMA)).collect()
    assert [(r.blank, r.duplicate, r.cost, r.edits) for r in rows] == [(3, 0, 9, "DDD")]
