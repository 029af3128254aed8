"""Suffix arrays by the difference-cover algorithm (Kärkkäinen and Sanders, 2003), with NumPy."""

from __future__ import annotations

import numpy as np

LONGEST = 2_000_000  # three names then fit in one 64-bit key


def _key(*columns: np.ndarray, base: int) -> np.ndarray:
    key = columns[0].astype("int64")
    for column in columns[1:]:
        key = key * base + column
    return key


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of `symbols` (integers of at least 1) in sorted order."""
    n = len(symbols)
    if n > LONGEST:
        raise ValueError(f"{n} symbols; at most {LONGEST} can be sorted at once")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), "int64")
    s = np.concatenate([symbols.astype("int64"), np.zeros(3, "int64")])
    base = max(int(s.max()), n) + 2

    # Sort the sampled suffixes, those at 1 and 2 modulo 3, by the names of their triples.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names, name = np.unique(_key(s[sample], s[sample + 1], s[sample + 2], base=base), return_inverse=True)
    if len(names) < len(sample):
        order = suffix_array(name + 1)
        name = np.empty(len(sample), "int64")
        name[order] = np.arange(len(sample))
    rank = np.zeros(n + 3, "int64")
    rank[sample] = name + 1

    # The remaining suffixes are one symbol before a sampled one.
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_key(s[rest], rank[rest + 1], base=base), kind="stable")]

    # Merge: a remaining suffix goes after the sampled ones that are smaller, counted for each kind.
    by_rank = np.empty(len(sample), "int64")
    by_rank[name] = sample
    ones, twos = by_rank[by_rank % 3 == 1], by_rank[by_rank % 3 == 2]
    before = np.searchsorted(_key(s[ones], rank[ones + 1], base=base), _key(s[rest], rank[rest + 1], base=base))
    before += np.searchsorted(
        _key(s[twos], s[twos + 1], rank[twos + 2], base=base), _key(s[rest], s[rest + 1], rank[rest + 2], base=base)
    )
    merged = np.empty(len(sample) + len(rest), "int64")
    at = before + np.arange(len(rest))
    merged[at] = rest
    free = np.ones(len(merged), bool)
    free[at] = False
    merged[free] = by_rank
    return merged[merged < n]
