"""Graph search for nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import data_dir
from tillroll.llm.vector_graph import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def exact(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    ids = np.array([i for i in vectors if i != query])
    scores = np.array([vectors[query] @ vectors[i] for i in ids])
    order = np.lexsort([ids, -scores])[:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def found_of(rows) -> dict[int, list[tuple[int, float]]]:
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def recall(found: dict, vectors: dict, k: int) -> float:
    return np.mean([len({i for i, _ in hits} & {i for i, _ in exact(vectors, q, k)}) / k for q, hits in found.items()])


@pytest.mark.parametrize("shard_rows", [700, 5000])
def test_recall_with_lengths_that_differ(spark, shard_rows):
    draw = np.random.default_rng(1)
    made = (draw.normal(size=(4000, 24)) * draw.uniform(0.5, 2, (4000, 1))).astype("float32")
    vectors = {i: v.astype("float64") for i, v in enumerate(made)}
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(made)], SCHEMA)
    found = found_of(nearest_neighbours(rows, rows.filter("vec_id % 20 = 0"), 20, shard_rows).collect())
    assert len(found) == 200 and recall(found, vectors, 20) > 0.95
    for query, hits in found.items():
        assert [s for _, s in hits] == pytest.approx([vectors[query] @ vectors[i] for i, _ in hits], rel=1e-12)


def test_recall_on_stored_embeddings(spark):
    stored = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    vectors = {r.vec_id: np.array(r.embedding) for r in stored.collect()}
    found = found_of(nearest_neighbours(stored, stored.filter("vec_id % 20 = 0"), 20, 1000).collect())
    assert recall(found, vectors, 20) > 0.97


def test_copies_and_unusable_vectors(spark):
    nan, far = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [far, 1.0]]
    rows = [(i, [1.0, 0.5], "") for i in range(50)] + [(100 + i, v, "") for i, v in enumerate(odd)]
    rows += [(200, [1.0, 0.25], ""), (200, [1.0, 0.25], ""), (300, [1.0, 1.0, 1.0], ""), (None, [1.0, 1.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = found_of(nearest_neighbours(table, table, 5).collect())
    assert set(found) == {*range(50), 200}
    assert [i for i, _ in found[2]] == [0, 1, 3, 4, 5]
    assert [i for i, _ in found[40]] == [0, 1, 2, 3, 4]
    assert [i for i, _ in found[200]] == [0, 1, 2, 3, 4]
    few = found_of(nearest_neighbours(table.filter("vec_id IN (1, 200)"), table.filter("vec_id = 1"), 5).collect())
    assert few == {1: [(200, 1.125)]}
    assert nearest_neighbours(table.filter(F.lit(False)), table, 5).count() == 0
