"""Conversation repair against a search through all edits.

All turns here are made up for the tests, broken ones included.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from feedload.llm import conversations


def cheapest(turns: str) -> tuple[int, str]:
    """Tries every sequence of edits with up to three inserted turns."""
    best = (4 * len(turns), "D" * len(turns))

    def search(at: int, roles: str, cost: int, edits: str) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        if edits.count("I") < 3:
            for role in "ua":
                search(at, roles + role, cost + 3, edits + "I")
        if at < len(turns):
            search(at + 1, roles, cost + 4, edits + "D")
            if turns[at] != "-":
                more = cost + 3 * turns[at].isupper()
                search(at + 1, roles + turns[at].lower(), more, edits + "K")
                for role in "ua":
                    search(at + 1, roles + role, more + 3, edits + "R")

    search(0, "", 0, "")
    return best


def test_edits_are_the_cheapest_and_first_of_equal_ones():
    rng = random.Random(4)
    for _ in range(400):
        turns = "".join(rng.choice("suaxSUAX-ua") for _ in range(rng.randint(0, 5)))
        assert conversations.lightest_edits(turns)[0][:2] == cheapest(turns), turns


@pytest.mark.parametrize("at_once", [1, 2, 7])
def test_long_conversations_come_out_as_in_one_go(monkeypatch, at_once):
    rng = random.Random(at_once)
    for _ in range(300):
        turns = [(i, rng.choice(["system", "user", "assistant", "tool"]), rng.choice(["a.", "b", "", "c!"]))
                 for i in range(rng.randint(0, 25))]
        edits = []
        for size in (at_once, 1000):
            monkeypatch.setattr(conversations, "AT_ONCE", size)
            talk = conversations._Conversation(1)
            edits.append([e for turn in turns for e in talk.add(*turn)] + list(talk.finish()))
        assert edits[0] == edits[1]


def test_repair_keeps_what_it_can(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "user", "So?"), (1, None, "system", "Be kind."),
            (2, 5, None, None), (None, 1, "assistant", "Yes"), (None, 2, "tool", "42.")]
    talks = spark.createDataFrame([(*r, "x", 0) for r in rows],
                                  "conv_id long, turn int, role string, text string, edit string, cost int")
    edits = {}
    for row in conversations.repair(talks).collect():
        edits.setdefault(row["conv_id"], []).append(row)
    assert "".join(e["edit"] for e in edits[1]) == "KKDR"
    reports = {r["conv_id"]: r for r in conversations.repair_report(talks).collect()}
    assert set(reports) == set(edits) == {1, 2, None}
    one = reports[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (1, 0, 1, 0, 2)
    kept = [f"{e['role']}:{e['text']}" for e in edits[1] if e["edit"] != "D"]
    assert one["repaired_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert one["cost"] == sum(e["cost"] for e in edits[1]) == 7
    assert tuple(reports[2])[1:7] == (0, 1, 0, 0, 0, 4) and reports[2]["audit"] == "D"
    assert reports[None]["truncated"] == 1
    assert conversations.repair_report(talks.limit(0)).count() == 0
