"""The partition is as even as the best contiguous one, and equal texts stay together."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from tillroll.llm import sharding
from tillroll.llm.sharding import Fill, Range, shard_documents, shard_starts


def best_capacity(sizes: list[int], shards: int) -> int:
    """Brute force: try capacities upwards."""
    capacity = max(sizes)
    while True:
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("sizes", [[5, 1, 1, 1, 9, 2, 2], [1] * 40, [100, 1, 1, 1], [7], list(range(1, 60))])
def test_capacity_is_minimal(sizes):
    fill = Fill([Range(i, 0, s, True) for i, s in enumerate(sizes)])
    for shards in (1, 2, 3, 8):
        cuts = [0, *fill.even_cuts(shards), fill.total]
        assert max(b - a for a, b in zip(cuts, cuts[1:])) == best_capacity(sizes, shards)


def test_refinement_finds_the_same_cuts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "STEP_BITS", 2)  # many levels of ranges on a small table
    rows = [(((i * 2654435761) % 2**64) - 2**63, 1 + i % 17) for i in range(300)]
    groups = spark.createDataFrame(rows, "text_hash long, size long").cache()
    starts = shard_starts(groups, 5)
    sizes = [s for _, s in sorted(rows)]
    bounds = [-(2**63), *starts, 2**63]
    held = [sum(s for h, s in rows if a <= h < b) for a, b in zip(bounds, bounds[1:])]
    assert sum(held) == sum(sizes) and max(held) == best_capacity(sizes, 5)


def test_odd_rows(spark):
    rows = [(i, f"text {i % 97} é") for i in range(400)] + [(1, None), (2, ""), (None, "x"), (3, "big" * 50_000)]
    rows += [(9, "repeated row")] * 3
    frame = spark.createDataFrame([(a, b, 0, "mine") for a, b in rows], "doc_id long, text string, shard int, size string")
    got = shard_documents(frame, 8).collect()
    assert sorted((r.doc_id or -1, r.text_crc32) for r in got) == sorted(
        (a or -1, zlib.crc32((b or "").encode())) for a, b in rows
    )
    shard_of, slots = defaultdict(set), defaultdict(list)
    for r in got:
        shard_of[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
