"""Shards of nearly equal size, with equal texts kept together.

Documents are ordered by a hash of their text, so equal texts form one atomic group. The order is cut
into contiguous shards under the smallest capacity for which a greedy fill needs no more shards than
asked for (a minimax contiguous partition), found by binary search.

The groups are never gathered: the search works on sums over ranges of the hash. Only ranges in which
a cut may fall are split further, 1024 ways at a time, until every cut lies between two groups.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import number_within
from tillroll.sources.scratch import Scratch

STEP_BITS = 10


class Range(NamedTuple):
    """Text hashes that share their leading bits: `prefix` is the hash shifted right by `shift`."""

    prefix: int
    shift: int
    size: int
    whole: bool  # holds a single group, so no cut can fall inside

    @property
    def first_hash(self) -> int:
        return self.prefix << self.shift


class Fill:
    """Greedy filling of shards along ordered ranges."""

    def __init__(self, ranges: list[Range]):
        self.ranges = ranges
        self.ends = [0, *accumulate(r.size for r in ranges)]
        self.total = self.ends[-1]

    def next_cut(self, start: int, capacity: int, divisible: bool) -> int:
        """The furthest cut a shard from `start` reaches; `divisible` lets it fall inside a split range."""
        reach = min(start + capacity, self.total)
        at = bisect_right(self.ends, reach) - 1
        if divisible and at < len(self.ranges) and not self.ranges[at].whole:
            return reach
        return max(start, self.ends[at])

    def cuts(self, capacity: int, shards: int, divisible: bool = False, start: int = 0) -> list[int]:
        found = []
        for _ in range(shards):
            start = self.next_cut(start, capacity, divisible)
            found.append(start)
        return found

    def smallest_capacity(self, shards: int, divisible: bool) -> int:
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, divisible)[-1] == self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def undecided(self, shards: int) -> list[Range]:
        """Ranges that may hold a cut of the best partition and can still be split."""
        least, most = self.smallest_capacity(shards, True), self.smallest_capacity(shards, False)
        windows = zip(self.cuts(least, shards), self.cuts(most, shards, True))
        even = ((self.total * k // shards,) * 2 for k in range(1, shards))
        found = set()
        for low, high in [*windows, *even]:
            for at in range(bisect_right(self.ends, low) - 1, min(bisect_right(self.ends, high), len(self.ranges))):
                if not self.ranges[at].whole and self.ends[at] < high or self.ends[at] < low < self.ends[at + 1]:
                    found.add(at)
        return [self.ranges[at] for at in sorted(found) if not self.ranges[at].whole]

    def even_cuts(self, shards: int) -> list[int]:
        """Cuts under the smallest capacity, each as near to an even share as the rest allows."""
        capacity, start, found = self.smallest_capacity(shards, False), 0, []
        for left in range(shards - 1, 0, -1):
            furthest = self.next_cut(start, capacity, False)
            share = self.total * (shards - left) // shards
            at = bisect_right(self.ends, share) - 1
            near = sorted(self.ends[at : at + 2], key=lambda end: abs(end - share))
            fits = (c for c in near if start <= c <= furthest and self.cuts(capacity, left, start=c)[-1] == self.total)
            start = next(fits, furthest)
            found.append(start)
        return found


def _split(groups: DataFrame, parents: list[Range] | None) -> list[Range]:
    """Sums of the groups over the next finer ranges, of all hashes or within `parents`."""
    shift = 64 - STEP_BITS if parents is None else max(0, parents[0].shift - STEP_BITS)
    if parents is not None:
        groups = groups.filter(F.shiftright("text_hash", parents[0].shift).isin([p.prefix for p in parents]))
    rows = groups.groupBy(F.shiftright("text_hash", shift).alias("prefix")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")
    )
    return [Range(r.prefix, shift, r["size"], r.n == 1) for r in rows.collect()]


def shard_starts(groups: DataFrame, shards: int) -> list[int | None]:
    """The smallest text hash of each shard after the first; None for a shard without groups.

    `groups` has one row per text_hash with its size.
    """
    ranges = sorted(_split(groups, None), key=lambda r: r.first_hash)
    while doubt := Fill(ranges).undecided(shards):
        coarsest = max(r.shift for r in doubt)
        doubt = [r for r in doubt if r.shift == coarsest]
        ranges = sorted([*(set(ranges) - set(doubt)), *_split(groups, doubt)], key=lambda r: r.first_hash)
    fill = Fill(ranges)
    first_at = dict(zip(reversed(fill.ends[:-1]), reversed([r.first_hash for r in ranges])))
    return [first_at.get(cut) for cut in fill.even_cuts(shards)]


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Place every document in one of `shards` shards of nearly equal bytes.

    Takes doc_id and text; other columns are ignored. A document counts its UTF-8 bytes plus one, and
    a NULL text none. Returns doc_id, size, text_crc32, shard and slot, the document's place within
    its shard, gapless from 0. Equal texts share a shard, NULL and empty text included. A group larger
    than an even share sets the capacity. Repeated rows are placed one by one.
    """
    scratch = Scratch(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = scratch.store("sized", documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ))
    groups = scratch.store("groups", sized.groupBy("text_hash").agg(F.sum("size").alias("size")))
    starts = shard_starts(groups, shards)
    scratch.drop("groups")
    shard = sum((F.when(F.col("text_hash") >= h, 1).otherwise(0) for h in starts if h is not None), F.lit(0))
    placed = sized.withColumn("shard", shard.cast("int"))
    return number_within(placed, "shard", ["doc_id", "text_hash"], "slot").drop("text_hash")


def documents_sharded(spark: SparkSession, root: str) -> DataFrame:
    """Shard the stored `documents` table eight ways by bytes."""
    placed = shard_documents(spark.read.parquet(f"{root}/documents.parquet"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
