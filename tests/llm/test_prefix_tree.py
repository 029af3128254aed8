"""The tree of shared beginnings against a plain version; the conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_tree(conversations: dict[int, tuple]) -> set[tuple]:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for beginning in members:
        if beginning:
            children[beginning[:-1]].append(beginning)
    rows = set()
    for beginning in sorted(members, key=len, reverse=True):
        convs, under = members[beginning], children[beginning]
        words = len(beginning[-1][1].split()) if beginning else 0
        below[beginning] = sum(below[c][0] for c in under) or 1, (len(convs) - 1) * words + sum(below[c][1] for c in under)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(beginning))
        parent = members[beginning[:-1]][0] if beginning else None
        rows.add((convs[0], len(beginning), parent, len(convs), len(under), *below[beginning], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(conversations: dict[int, tuple]) -> list[tuple]:
    return [(c, t, role, text, 9) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


def grown(seed: int, n: int, longest: int) -> dict[int, tuple]:
    """Conversations that each begin with part of an earlier one."""
    draw, made = random.Random(seed), {0: ()}
    for conv_id in range(1, n):
        source = made[draw.randrange(conv_id)]
        new = tuple((draw.choice(["user", "assistant"]), "word " * draw.randrange(4)) for _ in range(draw.randrange(longest)))
        made[conv_id] = source[: draw.randrange(len(source) + 1)] + new
    return made


@pytest.mark.parametrize("part_turns", [1, 40, 1000])
def test_equals_a_plain_tree_however_far_it_is_split(spark, part_turns):
    made = grown(3, 60, 12)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = tree.prefix_tree(spark.createDataFrame(rows_of(made), SCHEMA), ids, part_turns)
    assert {tuple(r) for r in found.collect()} == plain_tree(made)
    assert found.count() == len(plain_tree(made))


def test_a_long_conversation_is_worked_on_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(tree, "BLOCK_TURNS", 16)
    made = {1: tuple(("user", f"turn {i}") for i in range(150))}
    made[2] = made[1][:100] + (("user", "other"),)
    found = tree.prefix_tree(spark.createDataFrame(rows_of(made), SCHEMA), part_turns=30)
    assert {tuple(r) for r in found.collect()} == plain_tree(made)


def test_a_component_at_least_halves_with_every_split(spark):
    made = {c: tuple(("user", f"turn {i}") for i in range(64)) for c in range(2)}
    made |= {c: made[0][: c - 1] + (("user", f"branch {c}"),) for c in range(2, 60)}
    found = tree.prefix_tree(spark.createDataFrame(rows_of(made), SCHEMA), part_turns=1)
    assert {tuple(r) for r in found.collect()} == plain_tree(made)


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, None, "a", 0), (1, 2, "user", None, 0), (1, 2, "user", None, 0), (None, 1, "user", "x", 0), (2, 1, "", "a", 0)]
    found = tree.prefix_tree(spark.createDataFrame(rows, SCHEMA))
    want = plain_tree({1: (("", "a"), ("user", ""), ("user", "")), 2: (("", "a"),)})
    assert {tuple(r) for r in found.collect()} == want
    empty = spark.createDataFrame([], SCHEMA)
    assert tree.prefix_tree(empty).count() == 0
    only = tree.prefix_tree(empty, spark.range(3, 5).select(F.col("id").alias("conv_id"))).collect()
    assert {tuple(r) for r in only} == plain_tree({3: (), 4: ()})
