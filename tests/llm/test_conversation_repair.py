"""Conversation repair against an exhaustive search, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from carelake.llm.conversation_repair import edits_by_turn, hash_conversations, lightest_repair, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string"
MAY_FOLLOW = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(turns):
    """Least (cost, audit) by trying every edit of every turn in order; turns are (role initial, fault)."""
    def inserted(states):
        best = dict(states)
        for _ in range(2):
            for before, (cost, audit) in list(best.items()):
                for role in "ua":
                    if (before, role) in MAY_FOLLOW:
                        new = (cost + 2, audit + "I")
                        best[role] = min(best.get(role, new), new)
        return best

    states = {"": (0, "")}
    for role, fault in turns:
        found = {}
        for before, (cost, audit) in inserted(states).items():
            options = [(before, 3, "D")]
            if fault not in "bd":
                late = int(fault == "t")
                options += [(r, 2 + late, "R") for r in "ua"] + [(role, late, "K")]
            for after, more, edit in options:
                if edit == "D" or (before, after) in MAY_FOLLOW:
                    new = (cost + more, audit + edit)
                    found[after] = min(found.get(after, new), new)
        states = found
    return min(v for k, v in inserted(states).items() if k in ("", "a"))


def test_lightest_repair_equals_exhaustive_search():
    kinds = [r + f for r in "suax" for f in "-bdt"]
    short = [c for n in range(3) for c in itertools.product(kinds, repeat=n)]
    rnd = random.Random(3)
    long = [tuple(rnd.choice(kinds) for _ in range(rnd.randint(3, 12))) for _ in range(300)]
    for turns in short + long:
        assert lightest_repair("".join(turns)) == cheapest(turns), turns


def test_a_long_conversation_keeps_what_is_right():
    cost, audit = lightest_repair("s-" + "u-a-" * 2_000 + "u-")
    assert (cost, audit) == (2, "K" * 4_002 + "I")
    assert edits_by_turn("u-a-u-", "KKKI") == ["Ku", "Ka", "Ku Ia"]


@pytest.fixture(scope="module")
def conversations():  # made-up chat turns with every fault
    return [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, None, "system", "Be kind."), (2, 1, "assistant", "Yes?"), (2, 4, "user", "cut off"), (2, 4, "user", "cut off"),
        (3, 0, "user", " \t\n"), (3, 1, None, None),
        (4, None, "tool", "x."), (4, None, "user", "What now?  \n"), (4, None, "assistant", "é"),
        (None, 0, "user", "No id."), (None, 1, "assistant", "None."),
        (6, 0, "user", "y. " * 200_000), (6, 2, "user", "Again?"), (6, 5, "assistant", "Once."),
    ]


def test_repairs_of_odd_conversations(spark, conversations):
    table = spark.createDataFrame([(*r, 1, "c") for r in conversations], SCHEMA + ", place int, cost string")
    repaired = repair_conversations(table)
    report = {r["conv_id"]: tuple(r)[1:] for r in repaired.report.collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 2, 8, "KIKDD"), 3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 1, 2, 7, "DRR"), None: (0, 0, 0, 0, 0, 0, "KK"), 6: (3, 0, 0, 0, 1, 2, "KIKK")}
    texts = {}
    for r in repaired.turns.orderBy("place", "part").collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts[6] == ["user:" + "y. " * 200_000, "assistant:", "user:Again?", "assistant:Once."]
    assert 3 not in texts
    hashes = {r["conv_id"]: r["sha256"] for r in hash_conversations(repaired.turns).collect()}
    assert hashes == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_turns_of_one_conversation_over_many_segments(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5_001)]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert repaired.report.first()["audit"] == "K" * 5_001 + "I"
    kept = [r["text"] for r in repaired.turns.orderBy("place", "part").collect()]
    assert kept == [r[3] for r in rows] + [""]


def test_no_conversations(spark):
    repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.report.count() == repaired.turns.count() == hash_conversations(repaired.turns).count() == 0
