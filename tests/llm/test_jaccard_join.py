"""Groups agree with a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tillroll.llm import jaccard_join
from tillroll.llm.jaccard_join import connect, join_near_duplicates, shingle_sets

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(sets):
    """Smallest key reachable over pairs with enough overlap, comparing all pairs."""
    root = {k: k for k in sets}
    find = lambda k: k if root[k] == k else find(root[k])
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in sets}


def made_up():
    """Random texts, copies with a few words changed, a passage that many share, and odd texts."""
    draw = random.Random(11)
    word = lambda: draw.choice("an the re on ti es ou É e-f x, Ab".split()) + str(draw.randint(0, 9))
    passage, texts = [word() for _ in range(60)], []
    for i in range(60):
        words = [word() for _ in range(draw.choice([3, 8, 40, 150]))] + passage * (i % 3 == 0)
        for _ in range(draw.choice([1, 1, 4, 25])):
            texts.append(draw.choice([" ", "\n", " \t"]).join(words))
            for _ in range(draw.choice([0, 1, 2])):
                words[draw.randrange(len(words))] = word()
    return [None, "", " \n ", "one", "ONE", "one two", "\x1c \x85", "end ", "a b c d e", "a b c d e", *texts]


def test_shingles_are_those_of_a_plain_reading():
    texts = made_up()
    got = {row: len(s) for row, s in shingle_sets(pa.array(["cut off", *texts])[1:])}
    assert got == {i: len(shingles(t)) for i, t in enumerate(texts) if shingles(t)}


def test_trie_join_equals_all_pairs():
    draw = np.random.default_rng(2)
    for _ in range(150):
        base = np.unique(draw.integers(0, 60, 40))
        sets = [np.unique(np.append(draw.choice(base, draw.integers(1, len(base))), draw.integers(0, 90, draw.integers(0, 9)))) for _ in range(12)]
        sets = [s.astype("uint32") for s in {s.tobytes(): s for s in sets}.values()]
        want = groups({i: set(s.tolist()) for i, s in enumerate(sets)})
        assert list(connect(sets)) == [want[i] for i in range(len(sets))]


def test_agrees_with_all_pairs(spark, monkeypatch):
    texts = made_up()
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    want = {(i, len(sets[i]), root) for i, root in groups(sets).items()}
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    for cell_sets in (1000, 7):  # the second splits the larger groups into cells
        monkeypatch.setattr(jaccard_join, "CELL_SETS", cell_sets)
        assert {tuple(r) for r in join_near_duplicates(frame).collect()} == want


def test_repeated_rows_and_empty_table(spark):
    rows = [(5, "same text", ""), (5, "same text", ""), (None, "same text", ""), (2, None, "")]
    got = join_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 5), (2, 2), (5, 5), (5, 5)]
    assert join_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_more_near_copies_make_more_groups_and_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 20)
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 40)
    rows, connect_cells = [], jaccard_join._connect_cells

    def counted(cells, texts, table):
        rows.append((cells.count(), cells.groupBy("host", "part", "other").count().agg({"count": "max"}).first()[0] or 0))
        return connect_cells(cells, texts, table)

    monkeypatch.setattr(jaccard_join, "_connect_cells", counted)
    common, most = " ".join(f"word{i}" for i in range(200)), []
    for n in (200, 800):
        rows.clear()
        near = spark.createDataFrame([(i, f"{common} own{i}", "") for i in range(n)], SCHEMA)
        assert {r.component_id for r in join_near_duplicates(near).collect()} == {0}
        total = sum(r[0] for r in rows)
        assert total < 2 * n
        most.append(max(r[1] for r in rows))
    assert max(most) <= 2 * 20 + 10
