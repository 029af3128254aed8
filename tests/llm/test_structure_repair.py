"""Repair of conversation structure against a search over all edit lists; the turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

from tillroll.llm.structure_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, audit and digest of the cheapest edits, by trying edit lists in order of cost and initials."""
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(waiting)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        moves = [(2, "I", at, z, f"{NAMES[z]}:") for z in NEXT[state] if z in NAMES]
        if at < len(turns):
            role, text = turns[at]
            moves.append((3, "D", at + 1, None, None))
            if text.strip() and turns[at] not in turns[:at]:
                extra = text.strip()[-1] not in ".!?"
                moves += [(2 + extra, "R", at + 1, z, f"{NAMES[z]}:{text}") for z in NEXT[state] if z in NAMES]
                if role[:1] in NEXT[state]:
                    moves.append((int(extra), "K", at + 1, role[:1], f"{role}:{text}"))
        for price, edit, to, z, line in moves:
            after = state if z is None else NEXT[state][z]
            heapq.heappush(waiting, (cost + price, audit + edit, to, after, lines if line is None else (*lines, line)))


def test_edits_are_the_cheapest_and_least_ones(spark):
    draw, made = random.Random(5), {}
    for conv_id in range(400):
        made[conv_id] = [
            (draw.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), draw.choice(["Yes.", "No", "", "Why? ", f"{i}!"]))
            for i in range(draw.randrange(1, 12))
        ]
    made[400] = [(draw.choice(["user", "assistant"]), f"{i}.") for i in range(3000)]
    rows = [(c, t, role, text, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    _, report = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in report.collect()}
    assert found == {c: plain_repair(turns) for c, turns in made.items()}


def test_repaired_turns_and_faults(spark):
    rows = [
        (1, None, "assistant", "Hello.", ""), (1, 3, "user", "And", ""), (1, 3, "user", "And", ""), (1, 7, None, None, ""),
        (None, 1, "user", "Whose?", ""),
    ]
    turns, report = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = report.first().asDict()
    assert {k: found[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {
        "gaps": 3, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2,
    }
    repaired = [(r.role, r.text) for r in turns.orderBy("step").collect()]
    roles = [role for role, _ in repaired]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert [part.count() for part in empty] == [0, 0]
