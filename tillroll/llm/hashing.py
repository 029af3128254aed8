"""64-bit hashes of the words and stretches of many texts at once, with NumPy.

A stretch's hash is the sum of a random number per byte times a power of an odd base, brought to the
same power wherever the stretch begins. Running sums give it for every stretch in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(64).integers(1, 2**63, 256, dtype="uint64")
FOLDED_VALUES = BYTE_VALUES.copy()  # A to Z count as a to z
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, "uint64")
    steps[0] = 1
    return np.cumprod(steps)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    size = max(BLOCK_BYTES + 1, 1 << (n - 1).bit_length())
    return _powers(BASE, size)[:n], _powers(pow(BASE, -1, 2**64), size)[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a sum over all 64 bits (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about `block_bytes`: first row, UTF-8 bytes, and offsets of the texts in them.

    A NULL text is empty; a longer text is a run of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], "int64")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between white space, ignoring the case of A to Z, and how many each text has."""
    if not len(data):
        return np.zeros(0, "uint64"), np.zeros(len(offsets) - 1, "int64")
    white = WHITE[data]
    begins = np.ones(len(data) + 1, bool)  # a word can begin here: after white space or with a text
    begins[1:] = np.append(white, True)[: len(data)]
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1] & ~white)
    ends = np.flatnonzero((begins[1:] | np.append(white[1:], True)) & ~white) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum(FOLDED_VALUES[data] * up[:-1], out=sums[1:])
    counts = np.diff(np.searchsorted(starts, offsets))
    return mix((sums[ends] - sums[starts]) * down[starts]), counts
