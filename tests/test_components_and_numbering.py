"""Connected components and gapless numbering, on small graphs and groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.ranking import number_within


def test_chain_ring_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    ring = [(1000 + i, 1000 + (i + 1) % 30) for i in range(30)]
    odd = [(5000, 5000), (None, 7), (6001, 6000), (6000, 6001)]
    edges = spark.createDataFrame(chain + ring + odd, "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = {i: 1 for i in range(1, 201)} | {1000 + i: 1000 for i in range(30)} | {6000: 6000, 6001: 6000}
    assert got == want


def test_star_and_empty_table(spark):
    edges = spark.createDataFrame([(500, i) for i in range(1, 400)], "a long, b long")
    assert {r.component for r in connected_components(edges).collect()} == {1}
    assert connected_components(edges.filter("a < 0")).count() == 0


def test_numbers_have_no_gaps_in_split_groups(spark):
    rows = spark.range(1000).withColumn("g", F.when(F.col("id") % 10 > 2, 0).otherwise(F.col("id") % 10))
    rows = rows.withColumn("g", F.when(F.col("id") < 5, None).otherwise(F.col("g")))
    got = number_within(rows, "g", ["id"], rows_per_cell=50).collect()
    groups: dict = {}
    for r in got:
        groups.setdefault(r.g, []).append(r.number)
    assert len(got) == 1000
    assert all(sorted(n) == list(range(len(n))) for n in groups.values())
