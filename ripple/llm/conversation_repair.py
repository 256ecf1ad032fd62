"""Repair the turn structure of conversations at the least cost.

A conversation is well formed if its roles are an optional system turn followed by pairs of
user and assistant turns; an empty one is too.  Every way to edit a conversation is a path
through a lattice of (turn, state of that pattern), whose arcs cost what their edit costs.
Bertsekas's auction algorithm finds the cheapest path: each node has a price, and a path
from the start is extended along the cheapest arc or contracted while its last node's price
rises.  Once it has converged, the arcs of all cheapest paths are tight, that is, cost
exactly the difference of their prices; the alphabetically first of these paths is traced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cost of each edit.  A turn that stays although its text breaks off costs more.
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
# Turns whose prices are settled together.  It bounds the work on long conversations.
WINDOW = 32

# States of the role pattern: nothing yet, after system, after user, after assistant.
# A user turn follows all but the third, an assistant turn the third alone.
FOLLOWS = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
COMPLETE = (0, 3)

VISIBLE = re.compile(r"[^ \t-\r]")
FINISHED = re.compile(r"[.!?][ \t-\r]*\Z")
END = "end"
SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired array<struct<role:string,text:string>>")


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated, or none."""
    seen, faults = set(), []
    for role, text in turns:
        key = blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()
        if not VISIBLE.search(text):
            faults.append("blank")
        elif key in seen:
            faults.append("duplicate")
        else:
            faults.append("" if FINISHED.search(text) else "truncated")
        seen.add(key)
    return faults


def arcs(initial: str, fault: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits possible at a turn, in order: initial, cost, turns consumed, next state."""
    after = FOLLOWS[state][1]
    if initial == END:
        return [("I", INSERT, 0, after)] + ([("", 0, 1, 0)] if state in COMPLETE else [])
    edits = [("D", DELETE, 1, state), ("I", INSERT, 0, after)]
    if fault not in ("blank", "duplicate"):
        extra = BROKEN_OFF if fault else 0
        if (state, initial) in KEPT:
            edits.append(("K", extra, 1, KEPT[state, initial]))
        edits.append(("R", REROLE + extra, 1, after))
    return edits


def settle(lattice: list[dict], prices: list[list[int]], state: int) -> None:
    """Raise prices by auction until ``prices[0][state]`` is the cost from there to the end.

    ``prices`` has one more row than ``lattice``: the known costs behind the window.
    """
    path = [(0, state)]
    while path[-1][0] < len(lattice):
        at, state = path[-1]
        best, node = min((cost + prices[at + step][after], (at + step, after))
                         for _, cost, step, after in lattice[at][state])
        if prices[at][state] < best:
            prices[at][state] = best
            if len(path) > 1:
                path.pop()
        else:
            path.append(node)


def trace(lattice: list[dict], prices: list[list[int]], state: int) -> tuple[list, int]:
    """The alphabetically first path of tight arcs through a window, and the state behind it."""
    dead, path, taken = set(), [(0, state)], []
    while path[-1][0] < len(lattice):
        at, state = path[-1]
        for edit, cost, step, after in lattice[at][state]:
            node = (at + step, after)
            if node not in dead and prices[at][state] == cost + prices[node[0]][after]:
                path.append(node)
                taken.append((edit, state))
                break
        else:
            dead.add(path.pop())
            taken.pop()
    return taken, path[-1][1]


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, list[tuple[str, int]]]:
    """The least cost, and the edits (initial, state before it) of the first cheapest path."""
    lattice = [{state: arcs(initial, fault, state) for state in FOLLOWS}
               for initial, fault in zip([*initials, END], [*faults, ""], strict=True)]
    behind, windows = [0, 0, 0, 0], []
    for first in reversed(range(0, len(lattice), WINDOW)):
        window = lattice[first:first + WINDOW]
        # Prices start at a lower bound, as no arc has a negative cost.
        prices = [[min(behind)] * 4 for _ in window] + [behind]
        for state in FOLLOWS if first else (0,):
            settle(window, prices, state)
        behind = prices[0]
        windows.append((window, prices))
    edits, state = [], 0
    for window, prices in reversed(windows):
        taken, state = trace(window, prices, state)
        edits += taken
    return behind[0], edits[:-1]


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Describe and repair one conversation, given as (turn, role, text) in order."""
    rows = [(role, text) for _, role, text in turns]
    faults, initials = find_faults(rows), [role[:1] for role, _ in rows]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, edits = cheapest_edits(initials, faults)
    repaired, left = [], iter(rows)
    for edit, state in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            repaired.append({"role": role if edit == "K" else FOLLOWS[state][0], "text": text})
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("blank"), "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost, "audit": "".join(edit for edit, _ in edits), "repaired": repaired,
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find faults in conversations and repair each at the least cost.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as one
    space.  Turns are taken in the order of their number, those without one first; turns
    with equal numbers by role and text.  Returns one row per ``conv_id`` (null is one too):

    * ``gaps``: missing turn numbers; 0 if no turn has a number;
    * ``blank``, ``duplicate``, ``truncated``: turns with this as their first fault;
    * ``illegal``: neighbouring turns whose roles can't follow each other;
    * ``cost`` and ``audit``: the cheapest edits, one letter each: Keep, Rerole, Delete and
      Insert; of equally cheap ones the alphabetically first;
    * ``repaired``: the repaired turns.

    Blank turns and repeated ones are always deleted.  An empty table gives no rows.  A
    task holds one conversation at a time, since its repaired turns are one value.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, key, held = [], None, []
        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held and conv_id != key:
                    done.append({"conv_id": key} | repair(held))
                    held = []
                key = conv_id
                held.append(turn)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=ARROW)
                done = []
        if held:
            yield pa.RecordBatch.from_pylist([{"conv_id": key} | repair(held)], schema=ARROW)

    ordered = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(work, SCHEMA)


ARROW = pa.schema([
    *[(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()),
    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])
