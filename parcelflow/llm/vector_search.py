"""Exact top-k inner products with an impact-ordered index.

Vectors hold whole numbers. The index stores, per block of vectors, posting
segments by falling impact (the power of two that a component reaches), so the
components that can add most to a score come first. A search adds up one segment
after another for a block of queries. After each it knows how far a score can
still be off; it stops once that proves that few vectors can be among the
highest, and only those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.session import saved, table_path

BLOCK_VECTORS = 8_192
# Queries that meet an index block at once, and scores held for them at once.
QUERY_BLOCK, SCORED_QUERIES = 8_192, 512
INDEX_TYPE = "ids binary, width int, impacts array<int>, places array<binary>, components array<binary>"
QUERY_TYPE = "query_ids binary, query_width int, queries binary"


def build_index(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """One row per block of vectors; ``places`` and ``components`` hold its
    posting segments by falling ``impacts``.

    ``vector`` is an array of whole numbers without nulls. A place is vector
    number * width + dimension. Shorter vectors count as padded with zeros.
    """
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_VECTORS):
                part = batch.iloc[begin:begin + BLOCK_VECTORS]
                dense = padded(part["vector"])
                flat = dense.ravel()
                impact = np.where(flat == 0, 0, np.frexp(flat.astype(np.float64))[1])
                steps = np.unique(impact[impact > 0])[::-1]
                chosen = [np.flatnonzero(impact == step) for step in steps]
                yield pd.DataFrame([{
                    "ids": part["key"].to_numpy(np.int64).tobytes(), "width": dense.shape[1], "impacts": steps.tolist(),
                    "places": [c.astype(np.int64).tobytes() for c in chosen], "components": [flat[c].tobytes() for c in chosen]}])

    return vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")).mapInPandas(index, INDEX_TYPE)


def padded(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as the rows of one matrix, at least ``width`` wide."""
    sizes = np.fromiter(map(len, vectors), np.int64, len(vectors))
    dense = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    dense[np.arange(dense.shape[1]) < sizes[:, None]] = np.concatenate([*vectors, np.empty(0, np.int64)])
    return dense


def block_top(row: pd.Series, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of one index block for each query, ties to the smaller id."""
    ids, width = np.frombuffer(row["ids"], np.int64), row["width"]
    shared = min(width, queries.shape[1])
    asked = queries[:, :shared].astype(np.float64)
    exact = np.zeros((len(ids), width), np.int64)
    segments = [(np.frombuffer(p, np.int64), np.frombuffer(c, np.int64)) for p, c in zip(row["places"], row["components"], strict=True)]
    for places, components in segments:
        exact.ravel()[places] = components
    rest = (exact[:, :shared].astype(np.float64) ** 2).sum(1)
    strength = np.sqrt((asked ** 2).sum(1))
    own = query_ids[:, None] == ids
    score = np.zeros((len(asked), len(ids)))
    kth = min(k, len(ids)) - 1
    possible = ~own
    for places, components in segments:
        segment = np.zeros(exact.shape)
        segment.ravel()[places] = components
        score += asked @ segment[:, :shared].T
        rest -= (segment[:, :shared] ** 2).sum(1)
        # No score is off by more than this (Cauchy-Schwarz), rounding included.
        slack = strength[:, None] * (np.sqrt(np.maximum(rest, 0)) * (1 + 1e-9) + 1e-6 * np.sqrt(rest.max(initial=0) + 1)) + 1e-9 * np.abs(score)
        sure = np.where(own, -np.inf, score - slack)
        floor = np.partition(sure, -kth - 1, axis=1)[:, -kth - 1]
        possible = ~own & (score + slack >= floor[:, None])
        if possible.sum() <= 4 * k * len(asked):
            break
    query, member = np.nonzero(possible)
    value = np.empty(len(query), np.int64)
    for begin in range(0, len(query), 1 << 16):
        part = slice(begin, begin + (1 << 16))
        value[part] = (queries[query[part], :shared] * exact[member[part], :shared]).sum(1)
    order = np.lexsort((ids[member], -value, query))
    query, member, value = query[order], member[order], value[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    top = place < k
    return pd.DataFrame({"query_id": query_ids[query[top]], "vec_id": ids[member[top]], "score": value[top]})


def query_blocks(queries: DataFrame) -> DataFrame:
    """(key, vector) rows packed into blocks of bounded size, saved."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), QUERY_BLOCK):
                part = batch.iloc[begin:begin + QUERY_BLOCK]
                dense = padded(part["vector"])
                yield pd.DataFrame([{"query_ids": part["key"].to_numpy(np.int64).tobytes(), "query_width": dense.shape[1], "queries": dense.tobytes()}])

    return saved(queries.repartition(-(-queries.count() // QUERY_BLOCK) or 1).mapInPandas(pack, QUERY_TYPE))


def search(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products of each
    query with all indexed vectors but its own. Products must fit a long."""
    blocks = query_blocks(queries.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                ids = np.frombuffer(row["query_ids"], np.int64)
                asked = np.frombuffer(row["queries"], np.int64).reshape(len(ids), row["query_width"])
                for begin in range(0, len(ids), SCORED_QUERIES):
                    part = slice(begin, begin + SCORED_QUERIES)
                    yield block_top(row, ids[part], asked[part], k)

    # Blocks meet blocks without a shuffle or a broadcast, whatever their number.
    found = index.crossJoin(blocks.hint("shuffle_replicate_nl")).mapInPandas(best, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one, by inner product of
    components in 256ths. Vectors that are null or hold a null or non-finite
    component take no part."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long")).alias("vector"))
    index = saved(build_index(whole, "vec_id", "vector"))
    return search(index, whole.where("vec_id % 50 = 0"), "vec_id", "vector", 5)
