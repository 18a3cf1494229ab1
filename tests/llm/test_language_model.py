"""Word scores of the language model against sums over all segmentations in plain Python."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from tabscore.llm.language_id import LanguageModel


def _segmentations(word: bytes, pieces: set[bytes]) -> list[list[bytes]]:
    if not word:
        return [[]]
    return [[word[:n], *rest] for n in range(1, len(word) + 1) if word[:n] in pieces for rest in _segmentations(word[n:], pieces)]


def _sum(word: bytes, chance: dict[bytes, Decimal]) -> Decimal:
    """The same sum as over the list above, for words that have too many segmentations to list."""
    total = [Decimal(1)]
    for end in range(1, len(word) + 1):
        total.append(sum((total[i] * chance[word[i:end]] for i in range(end) if word[i:end] in chance), Decimal(0)))
    return total[-1]


def test_words_of_any_length_sum_all_segmentations():
    rng = random.Random(8)
    # made-up pieces and words; one piece is longer than a step of the scoring
    pieces = sorted({b" ", b" a", b" ab", b"ab", b"ba", b"abc", b"cab" * 5, b"abc" * 11, *(bytes([b]) for b in range(256))} - {b""})
    model = LanguageModel(pieces, ["x", "y"])
    weights = np.array([[10.0 ** -rng.randrange(1, 12) for _ in "xy"] for _ in pieces])
    model.chances[:-1] = weights
    chance = [{p: Decimal(float(w)) for p, w in zip(pieces, weights[:, i])} for i in range(2)]
    short = b" abcab"
    listed = sum(np.prod([float(chance[0][p]) for p in parts]) for parts in _segmentations(short, set(pieces)))
    assert float(_sum(short, chance[0])) == pytest.approx(listed)
    words = ["abc" * n for n in (1, 7, 8, 9, 16, 17, 40, 400)] + ["q" * n for n in (22, 23, 24, 25, 47, 48, 49, 2000)]
    words += ["".join(rng.choice("abc\u3042") for _ in range(n)) for n in (5, 30, 90, 300)]
    for texts in (words, words[::-1]):
        model.forget()
        for word, (x, y) in zip(texts, model.score(pa.array(texts))):
            want = [_sum(b" " + word.encode(), c).ln() for c in chance]
            assert x - y == pytest.approx(float(want[0] - want[1]), rel=1e-9, abs=1e-7)
