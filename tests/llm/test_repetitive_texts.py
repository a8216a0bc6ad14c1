"""Texts that repeat themselves are tiled like any others, in bounded memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from parcelflow.llm import decontamination as d
from parcelflow.llm.text import shingle_hashes


def tiled_from_pairs(text, item, seed):
    a, b = shingle_hashes(text, seed), shingle_hashes(item, seed)
    places, items = np.nonzero(a[:, None] == b)
    return d.tiled_words(d.runs(places, items, seed), len(item), seed) if len(places) else 0


def test_tiling_by_length_equals_tiling_from_pairs():
    rng = np.random.default_rng(5)
    hashed = rng.integers(1, 1 << 63, 4).astype(np.uint64)
    for _ in range(400):
        kinds = rng.integers(1, 5)
        text, item = (hashed[rng.integers(0, kinds, rng.integers(3, 40))] for _ in range(2))
        assert d.tiled_by_length(text, item, 3) == tiled_from_pairs(text, item, 3)


@pytest.mark.parametrize("limit", [0, d.LISTED_PAIRS])
def test_leaks_dont_depend_on_the_way_of_tiling(monkeypatch, limit):
    monkeypatch.setattr(d, "LISTED_PAIRS", limit)
    known = d.Benchmark(["x", "y"], ["a b c d e f g h i j", "k l m n o " * 3], 5)
    assert dict(known.leaks("f g h i j, then a b c d e", 0.6)) == {"x": 1.0}
    assert dict(known.leaks("k l m n o k l m n o", 0.6)) == {"y": 10 / 15}
    assert dict(known.leaks("a b c d e", 0.6)) == {}


def test_repeated_words_take_little_memory():
    known = d.Benchmark(["x"], ["word " * 1_000], 5)
    tracemalloc.start()
    assert dict(known.leaks("word " * 20_000, 0.6)) == {"x": 1.0}
    assert tracemalloc.get_traced_memory()[1] < 20_000_000
    tracemalloc.stop()
