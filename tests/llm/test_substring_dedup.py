"""Removed spans agree with a table of all fixed-length strings."""

from __future__ import annotations

import random
from collections import Counter

from tillroll.llm import substring_dedup
from tillroll.llm.substring_dedup import remove_repeats, with_repeats

SCHEMA = "doc_id long, text string, n_chars int, repeats string"


def brute(texts, length):
    """Maximal runs of bytes covered by a string of `length` bytes that starts at two places or more."""
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    found = []
    for t in raw:
        covered = set()
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                covered.update(range(i, i + length))
        runs = [i for i in sorted(covered) if i - 1 not in covered], [i + 1 for i in sorted(covered) if i + 1 not in covered]
        found.append(list(zip(*runs)))
    return found


def made_up(length):
    """Random texts with shared passages of about `length` bytes, edits, periodic text and odd rows."""
    draw = random.Random(8)
    some = lambda n: "".join(draw.choices("abcdé ", k=n))
    passages = [some(n) for n in (length - 1, length, length + 1, 3 * length, 6 * length)]
    texts = [None, "", "short", "ab" * length, "x" * (2 * length), some(5 * length)]
    for _ in range(60):
        parts = [some(draw.randint(0, 2 * length)) if draw.random() < 0.5 else draw.choice(passages) for _ in range(draw.randint(1, 5))]
        text = list("".join(parts))
        if text and draw.random() < 0.4:
            text[draw.randrange(len(text))] = "z"
        texts += ["".join(text)] * draw.choice([1, 1, 1, 3])
    return texts


def check(spark, length):
    texts = made_up(length)
    frame = spark.createDataFrame([(i, t, 7, "own") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.doc_id: [tuple(s) for s in r.repeats or []] for r in with_repeats(frame, length).collect()}
    assert got == dict(enumerate(brute(texts, length)))


def test_agrees_with_a_table_of_all_strings(spark):
    check(spark, 40)


def test_large_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "PART_STRETCHES", 3)
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", 900)
    check(spark, 33)


def test_long_texts_are_read_in_pieces(spark):
    draw = random.Random(9)
    long = "".join(draw.choices("abcdefgh", k=2_500_000))
    cuts = [(10, 600), (1_048_000, 1_049_400), (2_499_000, 2_500_000), (5000, 5399)]
    rows = [(0, long, 0, "")] + [(i, f"{i}{long[a:b]}{i}", 0, "") for i, (a, b) in enumerate(cuts, 1)]
    got = {r.doc_id: [tuple(s) for s in r.repeats or []] for r in with_repeats(spark.createDataFrame(rows, SCHEMA), 400).collect()}
    assert got == {0: sorted(cuts[:3]), **{i: [(1, 1 + b - a)] for i, (a, b) in enumerate(cuts[:3], 1)}, 4: []}


def test_removal_keeps_whole_characters(spark):
    passage = "é" * 100
    rows = [(1, f"one {passage} end", 5, ""), (2, f"{passage} two", 5, ""), (3, None, 5, ""), (4, "alone", 5, "")]
    got = {r.doc_id: (r.text, r.n_chars) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA), 40).collect()}
    assert got == {1: ("one end", 7), 2: ("two", 3), 3: (None, 5), 4: ("alone", 5)}
    assert remove_repeats(spark.createDataFrame([], SCHEMA), 40).count() == 0
