"""Linked sets of shingles always meet in their prefixes, however many shingles in a row must agree."""

from __future__ import annotations

import numpy as np
import pytest

from tabscore.llm import near_duplicates as nd


@pytest.mark.parametrize("percent, run", [(80, 1), (80, 2), (80, 4), (90, 1), (90, 2), (90, 4), (90, 8)])
def test_linked_sets_meet(percent, run):
    rng = np.random.default_rng(percent + run)
    counts = rng.integers(1, 9, nd.COUNTERS).astype(np.uint32)
    linked = 0
    for _ in range(3000):
        size = int(rng.integers(1, 80))
        one = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        lost, new = rng.integers(0, 1 + size // 6, 2)
        # some changes fall on the front of the common order, where prefixes are
        front = one[np.lexsort((one, counts[(one >> nd._COUNTER).astype(np.int64)]))] if rng.random() < 0.5 else one
        other = np.concatenate([front[lost:], rng.integers(0, 1 << 63, new, dtype=np.uint64)])
        one, other = np.unique(one), np.unique(other)
        common = len(np.intersect1d(one, other))
        if 100 * common >= percent * (len(one) + len(other) - common) and not np.array_equal(one, other):
            linked += 1
            first = np.cumsum([0, len(one), len(other)])
            prefix, length = nd._prefixes(np.concatenate([one, other]), first, counts, percent, run)
            assert np.intersect1d(prefix[:length[0]], prefix[length[0]:]).size
    assert linked > 200
