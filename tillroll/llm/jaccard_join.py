"""Documents whose sets of word shingles overlap by three quarters or more, as an exact prefix-tree join.

All shingles have one global order, by how common they are over all documents. Two sets can only
reach the overlap if they share several of their rarest shingles: of n shingles, the rarest n / 4 + k
hold k that a partner has among its own. Sets that share too few of them with any others are left out.
The rest are brought together where they share one, in cells of bounded size, and joined there:

* A cell's sets are stored in a trie, most common shingles first, so that sets share their beginnings.
* Each probing set walks the trie level by level. What it has in common with a shared beginning is
  counted once for all sets below.
* A subtree is left as soon as the shingles that remain below it cannot make up the missing overlap.

Sets are only probed while they may still connect two groups, so a cell of near copies costs a few
walks and not all its pairs. Sets that meet in crowds are first dealt into cells that each hold the
crowd's first set as well. Only those that no cell connects to it are then compared with the whole
crowd, cell by cell. Equal sets are one class and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.counters import SLICES, Counter, how_common, is_marked, marked, summed
from tillroll.llm.hashing import mix, text_blocks, word_hashes
from tillroll.operators.components import connected_components
from tillroll.sources.scratch import Scratch

SHINGLE = 5
PART_SHINGLES = 2_000_000
CELL_SETS = 1_000
GROUP_SETS = 1_500
WEIGHTS = np.random.default_rng(5).integers(0, 2**62, SHINGLE, dtype="uint64") * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text that has words.

    A text of fewer than SHINGLE words has one shingle, all its words.
    """
    for first, data, offsets in text_blocks(texts):
        words, counts = word_hashes(data, offsets)
        padded = np.concatenate([words, np.zeros(SHINGLE - 1, "uint64")])
        runs = mix(sum(padded[k : k + len(words)] * WEIGHTS[k] for k in range(SHINGLE)))
        at = 0
        for row, n in enumerate(counts.tolist(), first):
            if n >= SHINGLE:
                yield row, np.unique(runs[at : at + n - SHINGLE + 1])
            elif n:
                yield row, mix(np.array([(words[at : at + n] * WEIGHTS[:n]).sum() + np.uint64(n)], "uint64"))
            at += n


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit number that stands for a set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], "uint64")).view("int64")[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its set's size and id, then this task's counts of shingles."""
    counter, seen = Counter(), set()
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("slice", pa.int32()), ("counts", pa.binary())])
    for batch in batches:
        sizes, ids = np.zeros(len(batch), "int64"), np.zeros(len(batch), "int64")
        for row, shingles in shingle_sets(batch.column("text")):
            sizes[row], ids[row] = len(shingles), set_id(shingles)
            if ids[row] not in seen:
                seen.add(ids[row])
                counter.add(shingles)
        none = pa.nulls(len(batch))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(ids), none.cast("int32"), none.cast("binary")], schema=schema
        )
    for place, counts in counter.slices():
        yield pa.RecordBatch.from_pylist([{"slice": place, "counts": counts}], schema=schema)


def _rare_shingles(table, parts: int):
    """Each set's necessary shingles, in as many parts as the reader asked for."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            found, owners, sizes = [np.zeros(0, "uint64")], [], []
            for _, shingles in shingle_sets(batch.column("text")):
                if (own := set_id(shingles)) in seen:
                    continue
                seen.add(own)
                needed = len(shingles) - (3 * len(shingles) + 3) // 4 + len(shingles) // 8 + 1
                rarest = np.argsort(how_common(table.value, shingles), kind="stable")[:needed]
                found.append(shingles[rarest])
                owners.append(own)
                sizes.append(needed)
            shingles, owner = np.concatenate(found), np.repeat(np.arange(len(owners), dtype="uint32"), sizes)
            part = ((shingles >> np.uint64(32)) % np.uint64(parts)).astype("int64")
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part, minlength=parts))
            rows, ids = [], np.array(owners, "int64")
            for number, (a, b) in enumerate(zip([0, *ends], ends)):
                if b > a:
                    own, place = np.unique(owner[order[a:b]], return_inverse=True)
                    rows.append((number, shingles[order[a:b]].tobytes(), place.astype("uint32").tobytes(), ids[own].tobytes()))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.binary(), pa.binary(), pa.binary()])]
                yield pa.RecordBatch.from_arrays(columns, ["part", "shingles", "places", "owners"])

    return emit


def _meet(group: pd.DataFrame) -> pd.DataFrame:
    """Bring the sets that share a rare shingle to the smallest of them, and count such shingles."""
    shingles = np.concatenate([np.frombuffer(s, "uint64") for s in group["shingles"]])
    owners = np.concatenate([
        np.frombuffer(o, "int64")[np.frombuffer(p, "uint32")] for o, p in zip(group["owners"], group["places"])
    ])
    order = np.lexsort((owners, shingles))
    shingles, owners = shingles[order], owners[order]
    new_shingle = np.append(True, shingles[1:] != shingles[:-1])
    fresh = new_shingle | np.append(True, owners[1:] != owners[:-1])
    owners, new_shingle = owners[fresh], new_shingle[fresh]
    begins = np.flatnonzero(new_shingle)
    lengths = np.diff(np.append(begins, len(owners)))
    shared = np.repeat(lengths > 1, lengths)
    pairs = pd.DataFrame({"host": np.repeat(owners[begins], lengths)[shared], "set_id": owners[shared]})
    return pairs.groupby(["host", "set_id"], as_index=False).size()


class Trie:
    """Sets as paths from the root, in levels; sets with a common beginning share its node."""

    def __init__(self, sets: list[np.ndarray]):
        """`sets` hold small numbers in ascending order, the most common shingle being 0."""
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        paths, sizes = [sets[i] for i in order], np.array([len(sets[i]) for i in order])
        same = np.zeros(len(paths), "int64")  # length of the beginning shared with the path before
        for i in range(1, len(paths)):
            n = min(sizes[i - 1], sizes[i])
            differ = paths[i - 1][:n] != paths[i][:n]
            same[i] = differ.argmax() if differ.any() else n
        self.order, self.levels = np.array(order), []
        level = [(0, len(paths), 0, 0)]  # first path, last path, depth above, node above
        while level:
            below, steps, rows = [], [], []
            for node, (a, b, depth, above) in enumerate(level):
                end = int(same[a + 1 : b].min()) if b - a > 1 else int(sizes[a])
                steps.append(paths[a][depth:end])
                rows.append((above, end, sizes[a:b].min(), sizes[a:b].max(), a if b - a == 1 else -1))
                if b - a > 1:
                    cuts = [a, *(a + 1 + np.flatnonzero(same[a + 1 : b] == end)), b]
                    below += [(x, y, end, node) for x, y in zip(cuts, cuts[1:])]
            lengths = np.array([len(s) for s in steps])
            self.levels.append((np.concatenate(steps), lengths, *np.array(rows).T))
            level = below

    def alike(self, probe: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """The sets whose overlap with `probe` is at least three quarters of their union."""
        marks[probe] = 1
        size, found, overlap = len(probe), [], np.zeros(1, "int64")
        alive = np.ones(1, bool)
        for steps, lengths, above, depth, least, most, path in self.levels:
            alive = alive[above]
            if not alive.any():
                break
            shared = np.zeros(len(steps) + 1, "int64")
            walked = np.repeat(alive, lengths)
            shared[1:][walked] = marks[steps[walked]]
            ends = np.cumsum(lengths)
            shared = np.cumsum(shared)
            overlap = overlap[above] + shared[ends] - shared[ends - lengths]
            # With all that remains in common, 7 * overlap >= 3 * (size + other size) must be in reach.
            alive = alive & (7 * (overlap + most - depth) >= 3 * (size + most)) & (3 * least <= 4 * size)
            found.append(path[alive & (path >= 0)])
        marks[probe] = 0
        return self.order[np.concatenate(found)] if found else np.zeros(0, "int64")


def connect(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of a group: sets linked through others are in one group."""
    trie, n = Trie(sets), len(sets)
    marks = np.zeros(1 + max(int(s[-1]) for s in sets), "int8")
    group, probed = np.arange(n), np.zeros(n, bool)
    while True:
        waiting = np.bincount(group[~probed], minlength=n)
        if np.count_nonzero(waiting) <= 1:
            return group  # sets not probed yet are all in one group, and the others met every set
        smallest = np.flatnonzero(waiting)[waiting[waiting > 0].argmin()]
        probe = np.flatnonzero((group == smallest) & ~probed)[0]
        probed[probe] = True
        joined = np.unique(group[trie.alike(sets[probe], marks)])
        group[np.isin(group, joined)] = joined.min(initial=group[probe])


def _join_cells(table):
    """Connects the sets of each cell; `free` are those that are not connected to the crowd's first set."""

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in frame.groupby(["host", "part", "other"], sort=False):
            hashes = [np.frombuffer(s, "uint64") for s in cell["shingles"]]
            every, number = np.unique(np.concatenate(hashes), return_inverse=True)
            rank = np.empty(len(every), "uint32")
            rank[np.argsort(-how_common(table.value, every).astype("int32"), kind="stable")] = np.arange(len(every))
            sets = [np.sort(s) for s in np.split(rank[number], np.cumsum([len(h) for h in hashes])[:-1])]
            group, ids = connect(sets), cell["set_id"].to_numpy()
            first = ids[np.unique(group, return_index=True)[1]][np.unique(group, return_inverse=True)[1]]
            free = ~np.isin(group, group[ids == cell["host"].to_numpy()])
            found.append(pd.DataFrame({"host": cell["host"], "a": ids, "b": first, "free": free})[free | (ids != first)])
        return pd.concat(found)

    return join


def _wanted_sets(wanted):
    """The sets whose ids may be wanted, once per task."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            ids, sets = [], []
            for _, shingles in shingle_sets(batch.column("text")):
                own = set_id(shingles)
                if own not in seen and is_marked(wanted.value, np.array([own]).view("uint64"))[0]:
                    seen.add(own)
                    ids.append(own)
                    sets.append(shingles.tobytes())
                if len(ids) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["set_id", "shingles"])
                    ids, sets = [], []
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["set_id", "shingles"])

    return emit


def _connect_cells(cells: DataFrame, texts: DataFrame, table) -> DataFrame:
    """Compare the sets of each cell (host, part, other, set_id, a stored table): see `_join_cells`."""
    wanted = texts.sparkSession.sparkContext.broadcast(marked(cells.select("set_id")))
    sets = texts.mapInArrow(_wanted_sets(wanted), "set_id long, shingles binary")
    filled = cells.join(sets.groupBy("set_id").agg(F.any_value("shingles").alias("shingles")), "set_id")
    groups = 1 + cells.count() // GROUP_SETS
    return filled.withColumn("group", F.pmod(F.xxhash64("host", "part", "other"), F.lit(groups))).groupBy(
        "group"
    ).applyInPandas(_join_cells(table), "host long, a long, b long, free boolean")


def _dealt(sets: DataFrame, own: Column, copies: Column, cross: bool = False) -> DataFrame:
    """Cells for sets that have one number of their own and meet all numbers of the other side."""
    names = ["other", "part"] if cross else ["part", "other"]
    return sets.withColumn(names[0], own).withColumn(names[1], F.explode(F.sequence(F.lit(0).cast("long"), copies - 1))).select(
        "host", "set_id", "part", "other"
    )


def join_near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents linked by a shingle overlap of at least three quarters of the union.

    Takes doc_id and text; other columns are ignored. Returns one row per row: doc_id, n_shingles and
    component_id, the smallest doc_id reachable. Texts that are NULL, empty or white space have no
    shingles and link with nothing. Sets and shingles are told apart by 64-bit hashes.
    """
    spark, scratch = documents.sparkSession, Scratch(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    described = scratch.store("described", texts.mapInArrow(
        _describe, f"doc_id long, n_shingles long, set_id long, {SLICES}"
    ))
    table = spark.sparkContext.broadcast(summed(described.filter("slice is not null").select("slice", "counts")))
    rows = described.filter("slice is null").select("doc_id", "n_shingles", "set_id")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    parts = 1 + total // 4 // PART_SHINGLES

    only_text = texts.select("text")
    rare = only_text.mapInArrow(_rare_shingles(table, parts), "part int, shingles binary, places binary, owners binary")
    met = scratch.store("met", rare.groupBy("part").applyInPandas(_meet, "host long, set_id long, size long").groupBy(
        "host", "set_id"
    ).agg(F.sum("size").alias("shared")))
    # A partner has at least three quarters as many shingles, and n / 8 + 1 of its rarest are shared.
    enough = met.groupBy("set_id").agg(F.sum("shared").alias("shared")).join(
        rows.groupBy("set_id").agg(F.max("n_shingles").alias("n")), "set_id"
    ).filter("shared >= floor(3 * n / 32) + 1")
    hosts = scratch.store("hosts", met.select("host", "set_id").join(enough.select("set_id"), "set_id", "left_semi"))
    crowds = hosts.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / CELL_SETS).alias("parts"))
    among = lambda n: F.pmod(F.xxhash64("set_id"), n)
    # The crowd's first set goes to every cell, each other set to one.
    with_first = hosts.join(crowds, "host").withColumn("part", F.explode(
        F.when(F.col("set_id") == F.col("host"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(among(F.col("parts"))))
    )).select("host", "set_id", "part", F.lit(0).cast("long").alias("other"))
    near_first = scratch.store("near_first", _connect_cells(scratch.store("cells", with_first), only_text, table))
    free = near_first.filter("free").select("host", F.col("a").alias("set_id")).join(crowds.filter("parts > 1"), "host").filter("set_id != host")
    apart = free.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / CELL_SETS).alias("free_parts"))
    crowded = hosts.join(crowds, "host").join(apart, "host")
    again = _dealt(free.join(apart, "host"), among(F.col("free_parts")), F.col("parts")).unionByName(
        _dealt(crowded, among(F.col("parts")), F.col("free_parts"), cross=True)
    )
    rest = _connect_cells(scratch.store("cells_again", again.distinct()), only_text, table)
    links = near_first.unionByName(rest).select("a", "b")

    linked = connected_components(links)
    grouped = rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("smallest")).join(
        linked, F.col("set_id") == F.col("node"), "left"
    ).withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_set = grouped.join(smallest, "component").select("set_id", "component_id")
    with_words = rows.filter("n_shingles > 0").join(by_set, "set_id").select("doc_id", "n_shingles", "component_id")
    result = scratch.store("joined", with_words.unionByName(
        rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    ))
    scratch.drop("described", "met", "hosts", "cells", "near_first", "cells_again")
    return result


def documents_joined(spark: SparkSession, root: str) -> DataFrame:
    """Group the near-duplicates among the stored `documents`."""
    return join_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
