"""Links and components agree with a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from tillroll.llm import embedding_dedup
from tillroll.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def made_up():
    """Random vectors, noisy copies of some, exact copies, and rows that link with nothing."""
    draw, rows = np.random.default_rng(4), []
    for i in range(300):
        base = draw.normal(size=64)
        for copy in range(1 + 3 * (i % 5 == 0) + 40 * (i == 7)):
            noise = draw.normal(size=64) * (0.3 if copy else 0)
            rows.append([base + noise, int(i % 3)])
    rows += [[rows[0][0], 0]] * 6 + [[rows[0][0], None], [np.zeros(64), 0], [[float("nan")] * 64, 0], [None, 1], [[], 1], [[1.0], 1], [[2.0], 1]]
    rows = [[None if v is None else [float(np.float32(x)) for x in v], label] for v, label in rows]
    rows.append([[1.0, None], 1])
    return [(i * 3, v, label, "own") for i, (v, label) in enumerate(rows)]


def brute(rows, least):
    usable = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links = {r[0]: set() for r in rows}
    for a in usable:
        for b in usable:
            if a[0] < b[0] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[a[0]].add(b[0])
                    links[b[0]].add(a[0])
    root = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            if (at := stack.pop()) not in root:
                root[at] = start
                stack += links[at]
    return {i: (len(links[i]), root[i], root[i] == i) for i in links}


def test_agrees_with_all_pairs(spark, monkeypatch):
    rows = made_up()
    want = brute(rows, 0.93)
    for cell_rows in (2048, 8):  # the second splits the larger buckets into cells
        monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert len(got) == len(rows) and all(got[i][0] <= want[i][0] for i in want)
        assert sum(g[0] for g in got.values()) >= 0.99 * sum(w[0] for w in want.values())
        assert sum(got[i] == want[i] for i in want) >= 0.97 * len(want)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
