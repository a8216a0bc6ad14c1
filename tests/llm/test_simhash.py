"""SimHash groups compared with every pair of documents. All texts are made up
for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from parcelflow.llm import simhash

DOCS = "doc_id long, text string, print string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    find = lambda k: k if group[k] == k else find(group[k])
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[max(find(a), find(b))] = min(find(a), find(b))
    least = {}
    for k, (doc, _) in enumerate(rows):
        least[find(k)] = min(doc, least.get(find(k), doc))
    return sorted((doc, f"{p:016x}", least[find(k)]) for k, ((doc, _), p) in enumerate(zip(rows, prints, strict=True)))


@pytest.mark.parametrize("tile", [4, 1024])
def test_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)  # more sections and many tiles per key
    pick = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two", "É x", "é x", "a b " * 20_000, "\x1fa b\xa0c"]
    for _ in range(12):
        base = pick.choices("abcdefghijklmnop", k=200)
        for _ in range(12):
            copy = list(base)
            for _ in range(pick.randrange(3)):
                copy[pick.randrange(200)] = "x"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts + texts[:30], start=5))
    pick.shuffle(rows)
    found = simhash.simhash_groups(spark.createDataFrame([(*r, "kept") for r in rows], DOCS))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
    assert len({g for *_, g in brute_force(rows)}) < 100


def test_no_close_pair_is_skipped():
    pick = np.random.default_rng(1)
    value = pick.integers(0, 2 ** 63, 200, np.uint64)
    other = value ^ (np.uint64(1) << pick.integers(0, 64, 200, np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 200, np.uint64))
    for sections in (1, 2, 4, 8, 16, 32):
        width = 64 // sections
        steps = simhash.key_steps(sections, 2)
        keys = [[sum((int(v) >> k * width & (1 << width) - 1).bit_count() * (width + 1) ** k for k in range(sections)) for v in side] for side in (value, other)]
        assert all(abs(a - b) in steps for a, b in zip(*keys, strict=True))


def test_odd_tables(spark, odd_dir):
    empty = spark.createDataFrame([], DOCS)
    assert simhash.simhash_groups(empty).count() == 0
    rows = [(None, "one two three"), (None, "four five six"), (7, "four five six"), (7, "four five six"), (8, None)]
    found = simhash.simhash_groups(spark.createDataFrame([(*r, None) for r in rows], DOCS)).collect()
    assert sorted(str(r.component_id) for r in found) == ["7", "7", "7", "8", "None"]
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = simhash.document_simhashes(spark, odd_dir)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert {r.doc_id: r.fingerprint for r in got.sample(0.1, 1).collect()}.items() <= {d: f"{plain_fingerprint(t):016x}" for d, t in docs}.items()
