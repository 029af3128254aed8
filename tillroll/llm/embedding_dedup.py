"""Near-duplicate vectors, found by cross-polytope hashing and checked by exact cosine.

A vector is rotated by three rounds of random signs and a fast Hadamard transform. Its hash is the axis
it then lies closest to, and its direction on it. Two hashes make a bucket, and six tables of buckets
are kept. In each table a vector is also put in the three buckets it came closest to falling into
(multiprobe), so that vectors at a cosine of 0.93 share a bucket in 999 of 1000 cases, closer ones more
often. Only vectors that share a bucket are compared, and only pairs that reach the cosine are links.

Equal vectors are one class and take part once. A bucket is split into cells of bounded size, and a
cell reports counts and a spanning set of links, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.sources.scratch import Scratch

TABLES, PROBES, NEAREST = 6, 4, 6
CELL_ROWS = 2048
GROUP_ROWS = 20_000


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs and a fast Hadamard transform, once for each row of `signs`."""
    n, d = vectors.shape
    for flips in signs:
        vectors, half = vectors * flips, 1
        while half < d:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
            half *= 2
        vectors = vectors / np.sqrt(d)
    return vectors


def _nearest_axes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest signed axes, best first, and how much further each is than the best."""
    both = np.concatenate([rotated, -rotated], axis=1)
    axes = np.argsort(-both, axis=1)[:, :NEAREST]
    reach = np.take_along_axis(both, axes, axis=1)
    return axes, (reach[:, :1] - reach) ** 2


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The TABLES * PROBES buckets of every unit vector; the table is part of a bucket's number."""
    n, d = vectors.shape
    width = 1 << max(1, (d - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :d] = vectors
    draw, found = np.random.default_rng(93), []
    for table in range(TABLES):
        (a, lost_a), (b, lost_b) = (_nearest_axes(rotate(padded, draw.choice([-1.0, 1.0], (3, width)))) for _ in "ab")
        lost = (lost_a[:, :, None] + lost_b[:, None, :]).reshape(n, -1)
        codes = ((table * 2 * width + a[:, :, None]) * 2 * width + b[:, None, :]).reshape(n, -1)
        found.append(np.take_along_axis(codes, np.argsort(lost, axis=1, kind="stable")[:, :PROBES], axis=1))
    return np.concatenate(found, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; scaling by the largest part first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, same in batch.groupby(batch["embedding"].map(len)):
            vectors = np.stack(same["embedding"].to_numpy())
            codes = buckets(unit(vectors.astype("float64")))
            each = np.repeat(np.arange(len(same)), codes.shape[1])
            raw = np.array([v.tobytes() for v in vectors.astype("float64" if vectors.dtype == "float64" else "float32")], object)
            yield pd.DataFrame({
                "space": same["space"].to_numpy()[each], "bucket": codes.ravel(), "class_id": same["class_id"].to_numpy()[each],
                "copies": same["copies"].to_numpy()[each], "vector": raw[each],
            })


def _cell_links(cell: pd.DataFrame, width: int, least: float) -> pd.DataFrame | None:
    """For the classes of one cell: how many vectors each links to here, and a class it is connected to."""
    first, second = cell["part"].iat[0], cell["other"].iat[0]
    vectors = unit(np.frombuffer(b"".join(cell["vector"]), f"<f{width}").reshape(len(cell), -1).astype("float64"))
    left = np.flatnonzero(cell["own"].to_numpy() == first)
    right = left if first == second else np.flatnonzero(cell["own"].to_numpy() == second)
    i, j = np.nonzero(vectors[left] @ vectors[right].T >= least)
    i, j = left[i], right[j]
    if first == second:
        i, j = i[i < j], j[i < j]
    if not len(i):
        return None
    ids, copies, bucket = cell["class_id"].to_numpy(), cell["copies"].to_numpy(), cell["bucket"].iat[0]
    # A pair may share several buckets; only the smallest of them counts it.
    linked, place = np.unique(np.concatenate([i, j]), return_inverse=True)
    codes = np.sort(buckets(vectors[linked]), axis=1)
    a, b = place[: len(i)], place[len(i) :]
    counts = np.zeros(len(cell), "int64")
    for at in range(0, len(i), 10_000):
        some = slice(at, at + 10_000)
        shared = (codes[a[some]][:, :, None] == codes[b[some]][:, None, :]).any(axis=2)
        smallest = np.where(shared, codes[a[some]], np.iinfo("int64").max).min(axis=1)
        here = smallest == bucket
        np.add.at(counts, i[some][here], copies[j[some][here]])
        np.add.at(counts, j[some][here], copies[i[some][here]])
    nearest = ids.copy()
    np.minimum.at(nearest, i, ids[j])
    np.minimum.at(nearest, j, ids[i])
    root = nearest.copy()  # follow the pairs until each class knows the smallest it is connected to
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        if (root == before).all():
            break
    return pd.DataFrame({"class_id": ids[linked], "links": counts[linked], "root": root[linked]})


def link_classes(classes: DataFrame, least: float) -> DataFrame:
    """(class_id, links, root) rows; a class's links add up over its rows, and each root is connected to it."""
    width = 8 if classes.schema["embedding"].dataType.elementType.typeName() == "double" else 4
    scratch = Scratch(classes.sparkSession)
    placed = scratch.store("placed", classes.mapInPandas(
        _to_buckets, "space long, bucket long, class_id long, copies long, vector binary"
    ))
    sizes = placed.groupBy("space", "bucket").count().filter("count > 1")
    parts = F.ceil(F.col("count") / CELL_ROWS)
    own = F.pmod(F.xxhash64("class_id"), parts)
    cells = placed.join(sizes, ["space", "bucket"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))
    ).select("*", F.least("own", "other").alias("part"), F.greatest("own", "other").alias("pair")).drop("other", "count")
    # Counted after copying, so that a crowded bucket makes more groups and not larger ones.
    groups = 1 + (sizes.agg(F.sum(F.col("count") * parts)).first()[0] or 0) // GROUP_ROWS

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        keys = ["space", "bucket", "part", "other"]
        found = [_cell_links(cell, width, least) for _, cell in group.groupby(keys, sort=False) if len(cell) > 1]
        found = [f for f in found if f is not None]
        return pd.concat(found) if found else pd.DataFrame({"class_id": [], "links": [], "root": []}, dtype="int64")

    together = cells.withColumnRenamed("pair", "other").withColumn(
        "group", F.pmod(F.xxhash64("space", "bucket", "part", "other"), F.lit(groups))
    )
    links = scratch.store("links", together.groupBy("group").applyInPandas(compare, "class_id long, links long, root long"))
    scratch.drop("placed")
    return links


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is `least` or more.

    Takes vec_id, label and embedding; other columns are ignored. Returns one row per row: vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id reachable) and kept. Rows
    without a label, and vectors that are NULL, empty, zero or have a NULL or non-finite part, link with
    nothing. Vectors of different length are never compared.
    """
    scratch = Scratch(vectors.sparkSession)
    part_ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("embedding", part_ok) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    space = F.xxhash64("label", F.size("embedding"))
    keyed = rows.filter("usable").select("vec_id", "embedding", space.alias("space"), F.xxhash64("label", "embedding").alias("class_id"))
    classes = scratch.store("classes", keyed.groupBy("class_id").agg(
        F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"),
        F.any_value("space").alias("space"), F.any_value("embedding").alias("embedding"),
    ))
    links = link_classes(classes.select("space", "class_id", "copies", "embedding"), least)
    roots = connected_components(links.select("class_id", "root"))
    counts = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    grouped = classes.select("class_id", "smallest", "copies").join(counts, "class_id", "left").join(
        roots, F.col("class_id") == F.col("node"), "left"
    ).withColumn("component", F.coalesce("component", "class_id"))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    summary = grouped.join(smallest, "component").select(
        "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    linked = keyed.select("vec_id", "class_id").join(summary, "class_id").select("vec_id", "n_links", "component_id")
    alone = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embeddings_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Link the stored `embeddings` at a cosine of 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), 0.93)
