"""Compact tables of 64-bit hashes for tasks to look things up in.

* `Counter` and `summed`: how common a hash is, at most, in a table of fixed size.
* `marked`: which hashes are wanted, in one bit each, sized by how many there are. A few unwanted ones
  pass, more so beyond MOST_BITS; whoever must have only wanted ones joins afterwards.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTERS = 1 << 22
SLICE = 1 << 16
SLICES = "slice int, counts binary"
BITS_EACH = 16
SLICE_BITS, MOST_BITS = 1 << 20, 1 << 28  # at most 32 MB


class Counter:
    """Counts of one task. Hashes share a counter where their low bits agree."""

    def __init__(self):
        self.counts = np.zeros(COUNTERS, "uint32")
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, hashes: np.ndarray) -> None:
        self.waiting.append((hashes & np.uint64(COUNTERS - 1)).astype("uint32"))
        self.held += len(hashes)
        if self.held > COUNTERS:
            self._flush()

    def _flush(self) -> None:
        if self.waiting:
            places, counts = np.unique(np.concatenate(self.waiting), return_counts=True)
            self.counts[places] += counts.astype("uint32")
        self.waiting, self.held = [], 0

    def slices(self) -> list[tuple[int, bytes]]:
        """The counters in packed slices, without those that are all zero."""
        self._flush()
        parts = self.counts.reshape(-1, SLICE)
        return [(i, zlib.compress(p.tobytes(), 1)) for i, p in enumerate(parts) if p.any()]


def summed(slices: DataFrame) -> np.ndarray:
    """The counts of all tasks on a scale of 16 bits: a thousand steps for each doubling.

    Each slice is summed by a task of its own; what returns has the same size for any input.
    """

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SLICE, "uint64")
        for packed in group["counts"]:
            total += np.frombuffer(zlib.decompress(packed), "uint32")
        scaled = (1000 * np.log2(1.0 + total)).astype("uint16")
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "counts": [scaled.tobytes()]})

    table = np.zeros((COUNTERS // SLICE, SLICE), "uint16")
    for row in slices.groupBy("slice").applyInPandas(add_up, SLICES).collect():
        table[row["slice"]] = np.frombuffer(row["counts"], "uint16")
    return table.ravel()


def how_common(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[(hashes & np.uint64(COUNTERS - 1)).astype("int64")]


def marked(hashes: DataFrame) -> np.ndarray:
    """A bit for every hash in the single column of `hashes`, a stored table."""
    wanted = BITS_EACH * max(1, hashes.count())
    bits = min(MOST_BITS, max(SLICE_BITS, 1 << (wanted - 1).bit_length()))
    places = hashes.select(F.col(hashes.columns[0]).bitwiseAND(bits - 1).alias("place"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        slot = np.zeros(SLICE_BITS, bool)
        slot[group["place"].to_numpy() % SLICE_BITS] = True
        return pd.DataFrame({"slice": group["place"].iloc[:1] // SLICE_BITS, "counts": [zlib.compress(np.packbits(slot).tobytes(), 1)]})

    table = np.zeros((bits // SLICE_BITS, SLICE_BITS // 8), "uint8")
    for row in places.distinct().groupBy(F.floor(F.col("place") / SLICE_BITS)).applyInPandas(
        lambda _, group: pack(group), SLICES
    ).collect():
        table[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), "uint8")
    return table.ravel()


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64(8 * len(table) - 1)).astype("int64")
    return (table[place >> 3] << (place & 7).astype("uint8") & 128) > 0
