"""Connected components of a graph held as an edge table, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import Scratch


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node of its neighbourhood (large star)."""
    ends = edges.select(F.col("u").alias("v"), F.col("v").alias("w")).unionByName(
        edges.select("v", F.col("v").alias("w"))
    )
    smallest = ends.groupBy("v").agg(F.min("w").alias("m"))
    return edges.join(smallest, "v").select("u", F.col("m").alias("v")).distinct()


def _smaller_joined(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them (small star)."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(smallest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` with the smallest node it is connected to.

    `edges` has two columns of one orderable type; direction, repeats and self-links do not matter,
    and links with a NULL end are left out. Returns `node` and `component`, one row per node that
    has an edge to another node.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so a chain of n nodes takes
    about log n rounds. Every step joins on a node with map-side combined minima and never gathers a
    neighbourhood in one row. Each round's edges replace the previous round's table.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    scratch = Scratch(edges.sparkSession)
    current = scratch.store("edges_0", edges.selectExpr("greatest(a, b) u", "least(a, b) v").distinct())
    seen, turn = None, 0
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
        current = scratch.store(f"edges_{turn}", _smaller_joined(_linked_to_smallest(current)))
        scratch.drop(f"edges_{turn - 1}")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
