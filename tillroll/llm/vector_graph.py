"""Nearest neighbours of vectors, searched in directed graphs with robustly pruned links.

Vectors are dealt into shards of bounded size. Each shard gets a graph: a greedy beam search from a
fixed entry point proposes near vectors as neighbours of a new one, and pruning keeps a link only if no
kept neighbour is much nearer to its end than the new vector is (Subramanya et al., 2019). That leaves
links in many directions, so a search gets close in few steps. Every query is searched in every shard,
a block of queries against one shard at a time, and the best of all shards are its neighbours.

Nearness is the inner product. A shard's vectors get one more coordinate that makes all of them equally
long, which turns the largest product into the smallest distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.scratch import Scratch

SHARD_ROWS = 8192
QUERY_ROWS = 2048
LINKS = 32
RELAXED = 1.4  # how much nearer a kept neighbour must be to a link's end for the link to go
BUILD_WIDTH, SEARCH_WIDTH = 64, 240
STEP = 512  # searches that walk at once
EXPANDED = 4  # beam entries whose links one step follows


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a last coordinate that gives all of them length 1, and an empty row at the end."""
    vectors = vectors / np.abs(vectors).max()
    lengths = np.einsum("nd,nd->n", vectors, vectors)
    rest = np.sqrt(np.maximum(lengths.max() - lengths, 0))
    longer = np.hstack([vectors, rest[:, None]]) / np.sqrt(lengths.max())
    return np.vstack([longer, np.zeros(longer.shape[1])]).astype("float32")


def beam_search(points: np.ndarray, links: np.ndarray, sought: np.ndarray, width: int) -> np.ndarray:
    """For every sought vector the `width` nearest points that a greedy walk from point 0 meets.

    Nearest first; the index of the empty last row of `points` fills places that stay free.
    """
    none, rows = len(points) - 1, np.arange(len(sought))[:, None]
    beam = np.full((len(sought), width), none)
    beam[:, 0] = 0
    near = np.full(beam.shape, -np.inf, "float32")
    near[:, 0] = sought @ points[0]
    walked = beam == none
    met = np.zeros((len(sought), len(points)), bool)
    met[:, [0, none]] = True
    active = rows[:, 0]
    while len(active):
        at = np.arange(len(active))[:, None]
        first = np.argsort(walked[active], axis=1, kind="stable")[:, :EXPANDED]  # the nearest not yet walked
        fresh = ~walked[active[:, None], first]
        walked[active[:, None], first] = True
        found = np.where(fresh[:, :, None], links[beam[active[:, None], first]], none).reshape(len(active), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = none
        found[met[active[:, None], found]] = none
        met[active[:, None], found] = True
        reach = np.where(found == none, -np.inf, np.einsum("nd,nkd->nk", sought[active], points[found]))
        ids = np.hstack([beam[active], found])
        scores = np.hstack([near[active], reach])
        done = np.hstack([walked[active], found == none])
        best = np.argsort(-scores, axis=1, kind="stable")[:, :width]
        beam[active], near[active], walked[active] = ids[at, best], scores[at, best], done[at, best]
        active = active[~walked[active].all(axis=1)]
    return beam


def prune(points: np.ndarray, ends: np.ndarray, near: np.ndarray) -> np.ndarray:
    """At most LINKS of the candidates `near` (one row per point in `ends`), nearest first and spread out."""
    none = len(points) - 1
    near = np.sort(np.where(near == ends[:, None], none, near), axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = none
    away = np.where(near == none, np.inf, 2 - 2 * np.einsum("nd,nkd->nk", points[ends], points[near]))
    order = np.argsort(away, axis=1, kind="stable")
    near, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
    between = 2 - 2 * (points[near] @ points[near].transpose(0, 2, 1))
    left, kept, row = near != none, np.full((len(ends), LINKS), none), np.arange(len(ends))
    for place in range(LINKS):
        pick = left.argmax(axis=1)
        some = left[row, pick]
        if not some.any():
            break
        kept[some, place] = near[row, pick][some]
        left &= RELAXED**2 * between[row, pick] > away
        left[row, pick] = False
    return kept


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Give the neighbours of new points a link to them, and prune where there are too many."""
    none = len(points) - 1
    ends, starts = links[new].ravel(), np.repeat(new, LINKS)
    ends, starts = ends[ends != none], starts[ends != none]
    order = np.argsort(ends, kind="stable")
    ends, starts = ends[order], starts[order]
    turn = np.arange(len(ends)) - np.searchsorted(ends, ends)
    for first in range(0, turn.max(initial=-1) + 1, LINKS):  # a popular neighbour takes its links in portions
        now = (turn >= first) & (turn < first + LINKS)
        known, place = np.unique(ends[now], return_inverse=True)
        both = np.hstack([links[known], np.full((len(known), LINKS), none)])
        both[place, LINKS + turn[now] - first] = starts[now]
        full = (both != none).sum(axis=1) > LINKS
        links[known[~full]] = np.sort(both[~full], axis=1)[:, :LINKS]
        for at in range(0, full.sum(), STEP):
            some = np.flatnonzero(full)[at : at + STEP]
            links[known[some]] = prune(points, known[some], both[some])


def build_graph(points: np.ndarray) -> np.ndarray:
    """Links of every point, entered in portions that double until they reach STEP points."""
    none = len(points) - 1
    links = np.full((len(points), LINKS), none)
    entered = 1
    while entered < none:
        new = np.arange(entered, min(none, entered + min(entered, STEP)))
        links[new] = prune(points, new, beam_search(points, links, points[new], BUILD_WIDTH))
        _link_back(points, links, new)
        entered += len(new)
    return links


def _packed(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype("float64")


def _graph_of_shard(shard: pd.DataFrame) -> pd.DataFrame:
    vectors = _packed(shard["embedding"])
    links = build_graph(equally_long(vectors)).astype("int32")
    return pd.DataFrame({
        "size": shard["size"].iloc[:1], "shard": shard["shard"].iloc[:1],
        "members": [shard["class_id"].to_numpy("int64").tobytes()], "vectors": [vectors.tobytes()], "links": [links.tobytes()],
    })


def _search_shard(pair: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k + 1 best classes of one shard for each query of one block."""
    row = pair.iloc[0]
    size = int(row["size"])
    vectors, sought = (np.frombuffer(row[name], "float64").reshape(-1, size) for name in ("vectors", "sought"))
    members, asking = (np.frombuffer(row[name], "int64") for name in ("members", "asking"))
    links, points = np.frombuffer(row["links"], "int32").reshape(-1, LINKS), equally_long(vectors)
    width, found = max(SEARCH_WIDTH, 2 * k), []
    for at in range(0, len(sought), STEP):
        some = sought[at : at + STEP]
        ahead = some / np.abs(some).max(axis=1, keepdims=True)
        ahead = np.hstack([ahead, np.zeros((len(some), 1))]).astype("float32")
        ids = beam_search(points, links, ahead, width)
        query, place = np.nonzero(ids < len(vectors))
        ids = ids[query, place]
        score = np.einsum("nd,nd->n", some[query], vectors[ids])
        order = np.lexsort([members[ids], -score, query])
        query, ids, score = query[order], ids[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) <= k
        found.append(pd.DataFrame({"query_id": asking[at + query[best]], "class_id": members[ids[best]], "score": score[best]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k nearest of `vectors` to each of `queries` by inner product, found by graph search.

    Both take vec_id and embedding; other columns are ignored. Returns query_id, rank from 1, vec_id and
    score, the inner product in double precision; ties go to the smaller vec_id. A query never finds its
    own vec_id. Vectors that are NULL, empty, zero or have a NULL or non-finite part take no part, nor do
    rows without a vec_id, and only vectors of equal length are compared. With fewer than k others, all
    are returned. A vec_id delivered with several vectors counts with the nearest of them.

    Equal vectors are one point of the graph. It stands for its k + 1 smallest vec_ids, which is all that
    a result can hold of them.
    """
    scratch = Scratch(vectors.sparkSession)
    numbers = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    part_ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", part_ok) & F.exists("embedding", lambda x: x != 0)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    listed = numbers(vectors).filter(usable).distinct().withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    points = scratch.store("points", listed.groupBy("embedding").agg(
        F.min("vec_id").alias("class_id"), F.sort_array(F.collect_list("vec_id")).alias("vec_ids")
    ).withColumn("size", F.size("embedding")))
    # Building a graph takes long for its few bytes, so the shards are spread over tasks by number, not size.
    tasks = 4 * (points.count() // shard_rows + 1)
    shards = points.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    graphs = scratch.store("graphs", points.join(shards, "size").withColumn(
        "shard", F.pmod(F.xxhash64("class_id"), "shards").cast("int")
    ).select("size", "shard", "class_id", "embedding").repartition(tasks, "size", "shard").groupBy("size", "shard").applyInPandas(
        _graph_of_shard, "size int, shard int, members binary, vectors binary, links binary"
    ))

    asked = scratch.store("asked", numbers(queries).filter(usable).distinct().withColumn("size", F.size("embedding")))
    blocks = asked.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).alias("blocks"))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "size": block["size"].iloc[:1], "block": block["block"].iloc[:1],
            "asking": [block["vec_id"].to_numpy("int64").tobytes()], "sought": [_packed(block["embedding"]).tobytes()],
        })

    packed = asked.join(blocks, "size").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).select(
        "size", "block", "vec_id", "embedding"
    ).groupBy("size", "block").applyInPandas(pack, "size int, block int, asking binary, sought binary")
    everywhere = packed.join(shards, "size").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards").cast("int") - 1)))
    pairs = everywhere.drop("shards").join(graphs, ["size", "shard"])
    hits = pairs.groupBy("size", "shard", "block").applyInPandas(
        lambda pair: _search_shard(pair, k), "query_id long, class_id long, score double"
    )
    members = points.select("class_id", F.explode("vec_ids").alias("vec_id"))
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    others = hits.join(members, "class_id").filter("vec_id != query_id")
    return others.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(ranked)
    ).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embeddings_searched(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of the stored `embeddings` to every vector whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)
