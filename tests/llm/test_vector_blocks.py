"""A search gives the same result however queries and vectors are cut into blocks."""

from __future__ import annotations

import numpy as np

from parcelflow.llm import vector_search


def test_many_query_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    vectors = np.random.default_rng(3).integers(-40, 40, (120, 6))
    vectors[50:60] = vectors[40]  # ties
    frame = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "id long, v array<long>").repartition(3)
    index = vector_search.build_index(frame, "id", "v")
    assert vector_search.query_blocks(frame.selectExpr("id as key", "v as vector")).count() >= 17
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.search(index, frame, "id", "v", 3).collect()}
    scores = vectors @ vectors.T
    for query in range(120):
        order = sorted((k for k in range(120) if k != query), key=lambda k: (-scores[query, k], k))[:3]
        assert [found[query, rank + 1] for rank in range(3)] == [(k, scores[query, k]) for k in order]
    assert vector_search.search(index, frame.limit(0), "id", "v", 3).count() == 0
