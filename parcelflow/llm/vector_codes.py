"""Compress vectors to one byte per part with learnt codebooks.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook. Components are whole numbers, so sums
don't depend on the order of rows, and the same table always gives the same
codebooks.

Parts are compared with all entries of a codebook at once, along a trie. Distinct
parts in lexicographic order are the leaves of a trie over their components.
Walking it depth first, the distances to all entries add up component by
component, and what parts have in common at their beginning is added once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.steps import saved
from parcelflow.session import table_path

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Below this, whole numbers are exact as doubles, which multiply faster.
EXACT_DOUBLE = 1 << 53
# Distances that a walk holds at once for leaves.
HELD_DISTANCES = 1 << 21


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of ``book`` (ties to the lower one) and its
    squared distance, for each row of ``parts``.

    Rows must be distinct and in lexicographic order.
    """
    count, width = parts.shape
    code, distance = np.zeros(count, np.int64), np.zeros(count, np.int64)
    largest = max((int(np.abs(x).max(initial=0)) for x in (parts, book)), default=0)
    kind = np.float64 if 4 * width * largest ** 2 < EXACT_DOUBLE else np.int64
    parts, book = parts.astype(kind), book.astype(kind)
    squares = book ** 2
    # Distances of the entries over all components from each depth on, less what
    # depends on the part.
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]

    def leaves(rows: np.ndarray, depth: int, shared: np.ndarray) -> None:
        step = max(1, HELD_DISTANCES // len(book))
        for some in (rows[k:k + step] for k in range(0, len(rows), step)):
            rest = parts[some, depth:]
            total = shared - 2 * (rest @ book[:, depth:].T) + (rest ** 2).sum(1)[:, None]
            if depth < width:
                total += tails[:, depth]
            code[some] = total.argmin(1)
            distance[some] = total[np.arange(len(some)), code[some]]

    # A node is a run of rows that begin alike, with the distances over that beginning.
    walk = [(0, count, 0, np.zeros(len(book), kind))] if count else []
    while walk:
        begin, end, depth, shared = walk.pop()
        alike = parts[begin, depth:] == parts[end - 1, depth:]
        common = depth + (width - depth if alike.all() else int(alike.argmin()))
        shared = shared + ((parts[begin, depth:common] - book[:, depth:common]) ** 2).sum(1)
        if common == width:
            leaves(np.array([begin]), common, shared)
            continue
        branches = begin + np.flatnonzero(np.diff(parts[begin:end, common], prepend=parts[begin, common] - 1))
        sizes = np.diff(branches, append=end)
        leaves(branches[sizes == 1], common, shared)
        walk += [(b, b + n, common, shared) for b, n in zip(branches[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True)][::-1]
    return code, distance


def distinct_parts(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """(position, part, n): the distinct parts of ``vector`` at each position and
    how often they occur, saved in lexicographic order."""
    cut = F.array(*(F.slice("vector", 1 + k * width, width) for k in range(parts)))
    counted = vectors.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part").agg(F.count("*").alias("n"))
    return saved(counted.repartitionByRange("position", "part").sortWithinPartitions("position", "part"))


def improved(books: list[np.ndarray], parts: DataFrame) -> list[np.ndarray]:
    """Each codebook with every entry moved to the mean, rounded down, of the
    parts nearest to it. An entry without parts stays."""
    width = books[0].shape[1]
    sent = parts.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((len(b), width + 1), np.int64) for b in sent.value]
        for batch in batches:
            for position, group in batch.groupby("position"):
                own, n = np.stack(group["part"]).astype(np.int64), group["n"].to_numpy()
                code, _ = nearest_entries(own, sent.value[position])
                np.add.at(sums[position], code, np.column_stack([own * n[:, None], n]))
        for position, total in enumerate(sums):
            if len(used := np.flatnonzero(total[:, -1])):
                yield pd.DataFrame({"position": position, "entry": used, "sums": list(total[used])})

    found = parts.mapInPandas(add_up, "position int, entry int, sums array<long>")
    # A codebook has few entries, so one row for each reaches the driver.
    total = found.groupBy("position", "entry").agg(F.array(*(F.sum(F.col("sums")[k]) for k in range(width + 1))).alias("sums")).collect()
    books = [b.copy() for b in books]
    for row in total:
        books[row["position"]][row["entry"]] = np.array(row["sums"][:-1], np.int64) // row["sums"][-1]
    return books


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per position for ``vectors`` (key, vector), learnt from all
    of them. Each starts as the parts of the ``entries`` vectors with the
    smallest keys; there are fewer entries if there are fewer vectors."""
    width = -(-(vectors.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    vectors = vectors.withColumn("vector", padded("vector", parts * width))
    first = vectors.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    start = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width)
    books = [start[:, k].copy() for k in range(parts)]
    if first and width:
        counted = distinct_parts(vectors, parts, width)
        for _ in range(rounds):
            books = improved(books, counted)
    return books


def padded(vector: str, size: int):
    """``vector`` with zeros added up to ``size`` components."""
    return F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(0), F.lit(size) - F.size(vector))))


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vectors`` with ``code``, one byte per part in hex, and ``error``, the
    squared distance between the vector and what its code stands for."""
    width = books[0].shape[1]
    sent = vectors.sparkSession.sparkContext.broadcast(books)

    @F.pandas_udf("struct<code:string,error:long>")
    def encoded(column: pd.Series) -> pd.DataFrame:
        books = sent.value
        whole = np.stack(column).astype(np.int64) if len(column) else np.zeros((0, len(books) * width), np.int64)
        codes, error = np.zeros((len(whole), len(books)), np.uint8), np.zeros(len(whole), np.int64)
        for k, book in enumerate(books if len(whole) else []):
            own, of = np.unique(whole[:, k * width:(k + 1) * width], axis=0, return_inverse=True)
            code, distance = nearest_entries(own, book)
            codes[:, k] = code[of.ravel()]
            error += distance[of.ravel()]
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": error})

    return vectors.withColumn("found", encoded(padded("vector", len(books) * width))).select("*", "found.*").drop("found")


def whole_vectors(rows: DataFrame, vector: str, scale: int = SCALE):
    """``vector`` in whole numbers, each component being ``scale`` times itself
    rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def compress_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, list[np.ndarray]]:
    """(key, code, error, label_error) for each vector, and the codebooks.

    ``label_error`` is the error summed over all vectors of the same label, null
    labels together. Vectors that are null or hold a null or non-finite component
    are left out. Shorter vectors count as padded with zeros. Repeated rows are
    each coded. An empty table gives no rows. Sums must fit a long.
    """
    vectors = saved(rows.select(F.col(key).alias("key"), F.col(label).alias("label"), whole_vectors(rows, vector).alias("vector"))
                    .where("vector is not null"))
    books = learn_codebooks(vectors)
    coded = saved(encode_vectors(vectors, books).select("key", "label", "code", "error"))
    labels = saved(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    result = coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return result.select(F.col("key").alias(key), "code", "error", "label_error"), books


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all numbers of the codebooks, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all ``embeddings`` and their errors, with a digest of
    the codebooks that were learnt from them."""
    coded, books = compress_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return coded.withColumn("codebooks_sha256", F.lit(codebooks_digest(books)))
