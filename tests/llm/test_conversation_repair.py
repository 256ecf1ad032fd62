"""Repair of conversations, against trying every sequence of edits.

All turns here are made up for the tests.
"""

import random
import re

import pytest

from ripple.llm import conversation_repair as CR

PATTERN = re.compile(r"(s?(ua)+)?\Z")


def every_repair(initials, faults, bound):
    """All valid edit sequences up to a cost, as (cost, edits)."""
    found = []

    def go(at, cost, edits, roles):
        if cost > bound:
            return
        if at == len(initials) and PATTERN.match(roles):
            found.append((cost, edits))
        for role in "ua":
            go(at, cost + 3, edits + "I", roles + role)
        if at < len(initials):
            go(at + 1, cost + 4, edits + "D", roles)
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 if faults[at] else 0
                go(at + 1, cost + extra, edits + "K", roles + initials[at])
                for role in "ua":
                    go(at + 1, cost + extra + 3, edits + "R", roles + role)

    go(0, 0, "", "")
    return found


@pytest.mark.parametrize("seed", range(60))
def test_edits_are_the_first_of_the_cheapest(seed, monkeypatch):
    monkeypatch.setattr(CR, "WINDOW", 1 + seed % 4)
    draw = random.Random(seed)
    size = draw.randint(0, 4)
    initials = [draw.choice(["u", "a", "u", "a", "s", " ", "x"]) for _ in range(size)]
    faults = [draw.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(size)]
    cost, edits = CR.cheapest_edits(initials, faults)
    assert (cost, "".join(e for e, _ in edits)) == min(every_repair(initials, faults, cost))


def test_long_conversation_is_settled_window_by_window():
    initials = ["u", "a"] * 3000
    initials[2500] = "a"
    cost, edits = CR.cheapest_edits(initials, [""] * len(initials))
    assert cost == 3 and len(edits) == 6000 and edits[2500][0] == "R"


def repaired(spark, rows, schema="conv_id long, turn long, role string, text string"):
    return {row.conv_id: row for row in CR.repair_conversations(spark.createDataFrame(rows, schema)).collect()}


def test_faults_and_repair_of_each_conversation(spark):
    found = repaired(spark, [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Hello."), (1, 4, "user", "cut of"),
        (2, None, None, None), (2, 3, "user", "\t"),
        (3, 1, "assistant", "Second?"), (3, None, "user", "First."),
        (None, 1, "user", "Alone."),
    ])
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (8, "KKDD")
    assert [tuple(turn) for turn in one.repaired] == [("user", "Hello."), ("assistant", "Hi!")]
    assert (found[2].blank, found[2].audit, found[2].repaired) == (2, "DD", [])
    assert (found[3].cost, found[3].audit) == (0, "KK")
    assert (found[None].cost, found[None].audit) == (3, "KI")


def test_empty_table_and_clashing_columns(spark):
    assert not repaired(spark, [])
    found = repaired(spark, [(1, 0, "user", "Hi.", "x", 9)],
                     "conv_id long, turn long, role string, text string, audit string, cost long")
    assert found[1].audit == "KI"
