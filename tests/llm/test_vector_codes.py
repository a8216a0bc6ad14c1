"""Vector codes compared with plain integer arithmetic over all vectors."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.llm import vector_codes

ROWS = "vec_id long, embedding array<double>, label int"


def brute_force(rows, parts=4, entries=256, rounds=4):
    """Assign and average as whole numbers, one part after another."""
    kept = sorted((k, [math.floor(1024 * x) for x in v], label) for k, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    if not kept:
        return set()
    width = len(kept[0][1]) // parts
    codes, errors, numbers = [""] * len(kept), [0] * len(kept), []
    for p in range(parts):
        own = np.array([v[p * width:(p + 1) * width] for _, v, _ in kept], object).reshape(len(kept), width)
        book = own[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((own[:, None] - book[None]) ** 2).sum(2)
            near = [int(min(range(len(book)), key=lambda e, d=d: (d[e], e))) for d in distance]
            if turn < rounds:
                for e in set(near):
                    members = own[[n == e for n in near]]
                    book[e] = members.sum(0) // len(members)
        codes = [c + f"{n:02x}" for c, n in zip(codes, near, strict=True)]
        errors = [e + d[n] for e, d, n in zip(errors, distance, near, strict=True)]
        numbers += book.ravel().tolist()
    by_label = Counter()
    for (_, _, label), e in zip(kept, errors, strict=True):
        by_label[label] += e
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    return {(k, c, e, by_label[label], digest) for (k, _, label), c, e in zip(kept, codes, errors, strict=True)}


@pytest.mark.parametrize("scale", [3, 10**8])
def test_trie_finds_the_nearest_entry(scale):
    pick = np.random.default_rng(2)
    for width, count in ((1, 5), (4, 300), (6, 1), (3, 0), (0, 1)):
        parts = np.unique(pick.integers(-scale, scale, (count, width)), axis=0)
        book = np.concatenate([pick.integers(-scale, scale, (9, width)), parts[:2], parts[:2]])
        distance = ((parts[:, None].astype(object) - book[None].astype(object)) ** 2).sum(2).reshape(len(parts), len(book))
        code, found = vector_codes.nearest_entries(parts, book)
        assert code.tolist() == [min(range(len(book)), key=lambda e, d=d: (d[e], e)) for d in distance]
        assert found.tolist() == [min(d) for d in distance]


def test_codes_equal_brute_force(spark, tmp_path):
    pick = np.random.default_rng(4)
    vectors = (pick.integers(-300, 300, (500, 8)) / 512).tolist()
    rows = [(k * 3 % 1009, v, [None, 1, 2][k % 3]) for k, v in enumerate(vectors)]
    rows += [(2000 + k, [0.1] * 8, 1) for k in range(300)]
    rows += [(3000, None, 1), (3001, [0.1] * 7 + [None], 1), (3002, [float("nan")] * 8, None), (3003, [float("-inf")] + [0.0] * 7, 2)]
    for name, some in (("all", rows), ("few", rows[:20]), ("one", rows[:1]), ("none", []), ("null", rows[-4:])):
        folder = tmp_path / name
        spark.createDataFrame(some, ROWS).withColumn("code", F.lit("x")).write.parquet(str(folder / "embeddings.parquet"))
        found = vector_codes.embedding_codes(spark, str(folder))
        assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        got = found.collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(some)


def test_repeated_and_short_vectors_are_coded(spark):
    rows = [(1, [0.5] * 5, 1), (1, [0.5] * 5, 1), (None, [], None), (None, [0.25], None)]
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, ROWS))
    assert sorted((str(r.vec_id), r.error) for r in coded.collect()) == [("1", 0), ("1", 0), ("None", 0), ("None", 0)]
    empty, _ = vector_codes.compress_vectors(spark.createDataFrame([(1, [], 1)], ROWS))
    assert [tuple(r) for r in empty.collect()] == [(1, "00000000", 0, 0)]


def test_embeddings_equal_brute_force(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert {tuple(r) for r in vector_codes.embedding_codes(spark, odd_dir).collect()} == brute_force(rows)
