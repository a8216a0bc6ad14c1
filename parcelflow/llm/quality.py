"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are fitted, one to target
texts and one to the raw corpus. The log-ratio of a document's probability under
them is its importance weight. Adding Gumbel noise and keeping the highest sums
draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.labels import labelled_texts
from parcelflow.llm.text import WordHashes, shingle_hashes
from parcelflow.session import saved, table_path

BUCKETS = 1 << 14
# Words (all bytes beyond ASCII count as letters) and runs of punctuation.
TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^0-9A-Za-z_\x80-\xff\s]+")
# Rows that may be sorted on the driver to end the search for the k-th highest.
LAST_ROWS = 10_000


def grams(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Buckets of the text's words, punctuation runs and pairs of both."""
    words = hashes.of(TOKEN.findall((text or "").encode()))
    both = np.concatenate([shingle_hashes(words, 1), shingle_hashes(words, 2)[:max(0, len(words) - 1)]])
    return (both % np.uint64(BUCKETS)).astype(np.int64)


def gram_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all of ``docs``; at most one row per
    bucket reaches the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, total = WordHashes(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for body in batch["body"]:
                total += np.bincount(grams(body, hashes), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = (docs.select(F.col(text).alias("body")).mapInPandas(count, "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"]
    return counts


def log_weight(text: Column, target: np.ndarray, raw: np.ndarray) -> Column:
    """Log-ratio of each text's probability under the target and the raw model,
    per word or pair; 0 for texts without any."""
    ratio = np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        own = (grams(x.as_py(), hashes) for x in texts)
        return pa.array([float(ratio[g].mean()) if len(g) else 0.0 for g in own], pa.float64())

    return weigh(text)


def highest(rows: DataFrame, score: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score``, ties to the smaller ``key``.

    Counts above candidate thresholds narrow down where the k-th row is, so the
    rows are never sorted as a whole.
    """
    low, high, count = rows.agg(F.min(score), F.max(score), F.count("*")).first()
    if k >= count:
        return rows
    above, within = 0, count
    while within > LAST_ROWS and high > low:
        width = (high - low) / 1024
        cell = F.least(F.floor((F.col(score) - low) / width), F.lit(1023))
        cells = rows.where(F.col(score).between(low, high)).groupBy(cell.alias("cell")).agg(
            F.count("*").alias("n"), F.min(score).alias("low"), F.max(score).alias("high")).orderBy(F.desc("cell")).collect()
        for found in cells:
            if above + found["n"] >= k:
                break
            above += found["n"]
        if found["n"] == within:
            break
        within, low, high = found["n"], found["low"], found["high"]
    # What is left is small, or rows of one score that differ by key only.
    last = rows.where(F.col(score).between(low, high)).orderBy(F.desc(score), key).limit(k - above)
    return rows.where(F.col(score) > high).union(last)


def resample(docs: DataFrame, target: DataFrame, keep: float, key: str = "doc_id", text: str = "text",
             sharpness: float = 100.0, seed: int = 11) -> DataFrame:
    """(key, log_weight, gumbel_key) of a share ``keep`` of ``docs``, drawn
    without replacement by importance for the ``target`` texts.

    ``sharpness`` is the number of words that a text counts for, whatever its
    length, so long texts don't decide the draw alone. Texts that are null or
    empty have weight 0, that of an average text.
    """
    weight = log_weight(F.col(text), gram_counts(target, text), gram_counts(docs, text))
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    scored = saved(docs.select(key, weight.alias("log_weight")).withColumn(
        "gumbel_key", sharpness * F.col("log_weight") - F.log(-F.log(uniform))))
    return highest(scored, "gumbel_key", key, round(keep * scored.count()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for training: as large a share of the corpus as the
    labels call good, by likeness to a bounded sample of the texts labelled good."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 1.0
    return resample(docs, labelled_texts(docs, labels.where("quality = 1")), share)
