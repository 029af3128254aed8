"""The tree of shared conversation beginnings, and what sharing each beginning saves.

A node is a distinct sequence of first turns. It is named by its depth and the smallest conv_id that
starts with it, so a conversation's own turns list all ancestors of its nodes.

Totals over subtrees come from a centroid decomposition. A node weighs as many turns as conversations
pass through it, so that the weight of a whole subtree is known from counting. Every component is split
at its centroid, the deepest node that still holds half of its weight. The total below the centroid is
added along the path from it up to the component's top, and the parts are split again. However deep or
lopsided the tree, a part has at most half the weight, so the number of rounds is logarithmic. Parts
small enough for one task are summed there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import global_row_number
from tillroll.sources.scratch import Scratch

PART_TURNS = 1000  # a component with at most so many turns is summed in one task
GROUP_NODES = 50_000
BLOCK_TURNS = 4096
TOP = ["top_conv", "top_depth"]


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth from 1, length of the conversation, words, and a 128-bit digest
    (a, b) of all turns up to it. A long conversation is worked on in blocks."""
    rows = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    numbered = global_row_number(rows, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")])
    spans = numbered.groupBy("conv_id").agg(F.min("row_number").alias("first"), F.count(F.lit(1)).alias("length"))
    turns = numbered.join(spans, "conv_id").withColumn("depth", F.col("row_number") - F.col("first") + 1).select(
        "conv_id", "depth", "length", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.xxhash64("depth", "role", "text").alias("one"), F.xxhash64(F.lit("b"), "text", "role", "depth").alias("two"),
    )
    within = Window.partitionBy("conv_id", "block").orderBy("depth")
    blocks = turns.filter(F.col("length") > BLOCK_TURNS).groupBy("conv_id", "block").agg(
        F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")
    )
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.select(
        "conv_id", "block", F.bit_xor("one").over(before).alias("one_before"), F.bit_xor("two").over(before).alias("two_before")
    )
    digest = lambda name: F.bit_xor(name).over(within).bitwiseXOR(F.coalesce(f"{name}_before", F.lit(0)))
    return turns.join(earlier, ["conv_id", "block"], "left").select(
        "conv_id", "depth", "length", "words", digest("one").alias("a"), digest("two").alias("b")
    )


def _at(steps: DataFrame, name: str, conv_id: str, depth: str) -> DataFrame:
    """The steps with their node's conv_id as `name`, to look up where a conversation is at a depth."""
    return steps.select(F.col("conv_id").alias(conv_id), F.col("depth").alias(depth), F.col("node_conv").alias(name))


def _part_totals(group: pd.DataFrame) -> pd.DataFrame:
    """Totals below each node of whole components, summed from the deepest nodes up."""
    group = group.sort_values("depth", ignore_index=True)
    conv, depth = group["conv_id"].to_numpy(), group["depth"].to_numpy()
    names = pd.MultiIndex.from_arrays([conv, depth])
    parent = names.get_indexer(pd.MultiIndex.from_arrays([group["parent_conv_id"].fillna(-1).astype("int64"), depth - 1]))
    parent[(conv == group["top_conv"]) & (depth == group["top_depth"])] = -1
    totals = group[["leaves", "saved"]].to_numpy("int64")
    for level in np.split(np.arange(len(group)), np.flatnonzero(np.diff(depth)) + 1)[::-1]:
        level = level[parent[level] >= 0]
        np.add.at(totals, parent[level], totals[level])
    return pd.DataFrame({"conv_id": conv, "depth": depth, "leaves": totals[:, 0], "saved": totals[:, 1]})


def subtree_totals(nodes: DataFrame, steps: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Sums of `leaves` and `saved` over the subtree of every node, itself included.

    `nodes` has conv_id, depth, parent_conv_id, turns (the weight of the subtree), leaves and saved;
    `steps` has the node_conv that each conversation is at, per depth.
    """
    scratch = Scratch(nodes.sparkSession)
    parts = nodes.join(_at(steps.filter("depth = 1"), "top_conv", "conv_id", "_").drop("_"), "conv_id").withColumn(
        "top_depth", F.lit(1).cast("long")
    )
    totals, small, turn = [], [], 0
    while True:
        weights = parts.groupBy(*TOP).agg(F.max("turns").alias("weight"))
        parts = scratch.store(f"parts_{turn}", parts.join(weights, TOP))
        small.append(parts.filter(F.col("weight") <= part_turns))
        large = parts.filter(F.col("weight") > part_turns)
        if large.isEmpty():
            break
        heavy = large.filter(2 * F.col("turns") >= F.col("weight"))
        cuts = heavy.groupBy(*TOP).agg(F.min_by(F.struct("conv_id", "depth", "turns"), "turns").alias("cut")).select(
            *TOP, F.col("cut.conv_id").alias("cut_conv"), F.col("cut.depth").alias("cut_depth"), F.col("cut.turns").alias("cut_turns")
        )
        below = (F.col("depth") >= F.col("cut_depth")) & (F.col("at_cut") == F.col("cut_conv"))
        located = scratch.store(f"located_{turn}", large.join(cuts, TOP).join(
            _at(steps, "at_cut", "conv_id", "cut_depth"), ["conv_id", "cut_depth"], "left"
        ).withColumn("below", F.coalesce(below, F.lit(False))))
        sums = located.filter("below").groupBy(*TOP, "cut_conv", "cut_depth", "cut_turns").agg(
            F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
        )
        up = sums.join(_at(steps, "node_conv", "cut_conv", "depth"), "cut_conv").filter("depth BETWEEN top_depth AND cut_depth")
        path = scratch.store(f"path_{turn}", up.select(F.col("node_conv").alias("conv_id"), "depth", "cut_depth", "cut_turns", "leaves", "saved"))
        totals.append(path.select("conv_id", "depth", "leaves", "saved"))
        kept = ["conv_id", "depth", "parent_conv_id", "turns", "leaves", "saved"]
        children = located.filter("below AND depth > cut_depth").withColumn("top_depth", F.col("cut_depth") + 1).drop("top_conv").join(
            _at(steps, "top_conv", "conv_id", "top_depth"), ["conv_id", "top_depth"]
        ).select(*kept, *TOP)
        lighter = path.filter("depth < cut_depth").select("conv_id", "depth", F.col("cut_turns").alias("gone"))
        above = located.filter("NOT below").join(lighter, ["conv_id", "depth"], "left").withColumn(
            "turns", F.col("turns") - F.coalesce("gone", F.lit(0))
        ).select(*kept, *TOP)
        parts, turn = children.unionByName(above), turn + 1
    rest = reduce(DataFrame.unionByName, small)
    groups = nodes.count() // GROUP_NODES + 1
    totals.append(rest.groupBy(F.pmod(F.xxhash64(*TOP), F.lit(groups))).applyInPandas(
        lambda _, group: _part_totals(group), "conv_id long, depth long, leaves long, saved long"
    ))
    return reduce(DataFrame.unionByName, totals).groupBy("conv_id", "depth").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )


def _digest_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 per node over its sorted members, fed as they stream by."""
    node, digest = None, None
    for batch in batches:
        conv, depth, members = (batch[c].to_numpy() for c in ("conv_id", "depth", "member"))
        starts = np.flatnonzero(np.append(True, (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1])))
        done = []
        for start, end in zip(starts, np.append(starts[1:], len(conv))):
            text = ",".join(map(str, members[start:end]))
            if node == (conv[start], depth[start]):
                text = "," + text
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv[start], depth[start]), hashlib.sha256()
            digest.update(text.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def prefix_tree(conversations: DataFrame, conv_ids: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one at depth 0.

    Takes conv_id, turn, role and text; other columns are ignored. Turns are ordered by `turn`, NULL
    first, ties by role and text; a NULL role or text is empty; rows without conv_id are left out.
    `conv_ids` (conv_id) adds conversations that have no turns. Without any conversation there is no row.

    Returns conv_id (the smallest that starts so), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words not repeated when every beginning of the subtree is kept once) and ends_sha256,
    a digest of the sorted conv_ids that end here.
    """
    scratch = Scratch(conversations.sparkSession)
    prefixes = scratch.store("prefixes", conversation_prefixes(conversations))
    found = scratch.store("found", prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("node_conv"), F.count(F.lit(1)).alias("n_convs"), F.any_value("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("turns"),
    ))
    steps = scratch.store("steps", prefixes.join(found.select("depth", "a", "b", "node_conv"), ["depth", "a", "b"]).select(
        "conv_id", "depth", "node_conv", (F.col("depth") == F.col("length")).alias("last")
    ))
    named = found.withColumnRenamed("node_conv", "conv_id").withColumn("above", F.col("depth") - 1).join(
        _at(steps, "parent_conv_id", "conv_id", "above"), ["conv_id", "above"], "left"
    )
    children = named.groupBy(F.col("parent_conv_id").alias("conv_id"), F.col("above").alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    nodes = scratch.store("nodes", named.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "turns",
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    ))
    totals = subtree_totals(nodes.drop("n_convs", "n_children"), steps, part_turns)

    every = prefixes.select("conv_id") if conv_ids is None else prefixes.select("conv_id").unionByName(conv_ids.select("conv_id"))
    every = every.filter("conv_id IS NOT NULL").distinct()
    # The empty beginning is known from two rows of totals.
    first, n_convs = every.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    top = nodes.agg(F.count_if(F.col("depth") == 1), F.greatest(F.sum("leaves"), F.lit(1)), F.coalesce(F.sum("saved"), F.lit(0))).first()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    root = conversations.sparkSession.createDataFrame(
        [(first, 0, None, n_convs, *top)] if n_convs else [], ", ".join(f"{c} long" for c in columns)
    )
    parent = F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.col("parent_conv_id"))
    tree = nodes.join(totals, ["conv_id", "depth"]).withColumn("parent_conv_id", parent).select(*columns).unionByName(root)

    silent = every.join(prefixes.filter("depth = 1"), "conv_id", "left_anti").select(
        F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member")
    )
    ends = steps.filter("last").select(F.col("node_conv").alias("conv_id"), "depth", F.col("conv_id").alias("member")).unionByName(silent)
    digests = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member").mapInPandas(
        _digest_members, "conv_id long, depth long, ends_sha256 string"
    )
    return tree.join(digests, ["conv_id", "depth"], "left").select(
        *columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
