"""Suffix arrays agree with plain sorting."""

from __future__ import annotations

import numpy as np

from tillroll.llm.suffixes import suffix_array


def test_agrees_with_sorting():
    draw = np.random.default_rng(1)
    for n in [*range(0, 40), 200, 501]:
        for letters in (1, 2, 5, 200):
            s = draw.integers(1, letters + 1, n)
            assert suffix_array(s).tolist() == sorted(range(n), key=lambda i: s[i:].tolist()), s
