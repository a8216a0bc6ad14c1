"""Near-duplicate documents by the distance of their SimHash fingerprints.

A fingerprint bit says which value most word runs of a text have at that bit of
their hash, so texts that share most word runs differ in few bits. Fingerprints
that differ in at most ``radius`` bits link.

All distinct fingerprints are compared exactly, in tiles, with exclusive-or and
bit counts. A tile holds fingerprints with equal population counts (numbers of
set bits), taken over equal sections of the fingerprint. Each differing bit
changes one of these counts by one, so tiles whose counts differ by more than the
radius in sum are skipped. The more fingerprints there are, the more sections
are counted; so tiles stay small, and the work grows about as the input does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.llm.components import connected_components
from parcelflow.llm.steps import saved
from parcelflow.session import table_path

BITS, RADIUS = 64, 2
SHINGLE_WORDS, HASH_SEED = 3, 42
TILE = 1024
# Tile pairs that one task compares.
TASK_PAIRS = 4096


def text_fingerprint(text: str | None) -> int:
    """SimHash of the runs of three words of a text, repeats included, as an
    unsigned number. Words are runs of characters other than ASCII white space,
    with A-Z in lower case. A shorter text is one run; without words it is 0."""
    words = (text or "").encode().lower().split()
    runs = [*map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS)), strict=False))] or [b" ".join(words)] * bool(words)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), "<u8", len(runs))
    ones = np.zeros(BITS, np.int64)
    for begin in range(0, len(runs), 255):  # as many as a byte can count
        bits = np.unpackbits(hashes[begin:begin + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(runs), bitorder="little").view("<u8")[0])


@F.arrow_udf(T.LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text, its 64 bits read as a signed number."""
    return pa.array(np.array([text_fingerprint(x.as_py()) for x in texts], np.uint64).view(np.int64))


def sections_for(count: int) -> int:
    """Sections whose population counts split ``count`` fingerprints into groups
    of about a tile at most, if bits are set at random."""
    sections = 1
    while sections < 32:
        width = BITS // sections
        if count * (math.comb(width, width // 2) / 2 ** width) ** sections <= TILE:
            break
        sections *= 2
    return sections


def count_key(value: Column, sections: int) -> Column:
    """The population counts of all sections, as the digits of one number."""
    width = BITS // sections
    mask = F.lit(-1 if width == BITS else (1 << width) - 1)
    digits = (F.bit_count(F.shiftrightunsigned(value, k * width).bitwiseAND(mask)).cast("long") * F.lit((width + 1) ** k) for k in range(sections))
    return sum(digits, F.lit(0).cast("long"))


def key_steps(sections: int, radius: int) -> list[int]:
    """What leads from a key to all keys within the radius that aren't lower."""
    steps = {0}
    for _ in range(radius):
        steps |= {s + sign * (BITS // sections + 1) ** k for s in steps for k in range(sections) for sign in (1, -1)}
    return sorted(s for s in steps if s >= 0)


def tiles_of(prints: DataFrame, sections: int) -> DataFrame:
    """(tile, key, members): distinct fingerprints ``print`` packed into tiles."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key, value = batch["key"].to_numpy(), batch["print"].to_numpy()
            place = np.arange(len(key)) - np.searchsorted(key, key)
            begins = np.flatnonzero(place % TILE == 0)
            yield pd.DataFrame({"key": key[begins], "members": [v.tobytes() for v in np.split(value, begins[1:])] if len(key) else []})

    keyed = prints.select(count_key(F.col("print"), sections).alias("key"), "print")
    ordered = keyed.repartitionByRange("key", "print").sortWithinPartitions("key", "print")
    return saved(ordered.mapInPandas(pack, "key long, members binary").withColumn("tile", F.monotonically_increasing_id()))


def close_pairs(one: np.ndarray, other: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``radius`` in two tiles.

    There are fewer links than fingerprints, however many pairs are close: each
    group is tied to one member.
    """
    left, right = np.nonzero(np.bitwise_count(one[:, None] ^ other) <= radius)
    right = right + len(one)
    group = np.arange(len(one) + len(other))
    while len(left):
        lower, new = np.minimum(group[left], group[right]), group.copy()
        np.minimum.at(new, left, lower)
        np.minimum.at(new, right, lower)
        new = new[new]
        if (new == group).all():
            break
        group = new
    members = np.concatenate([one, other])
    tied = np.flatnonzero(members != members[group])
    return members[tied], members[group[tied]]


def close_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints ``print`` that differ
    in at most ``radius`` bits."""
    sections = sections_for(prints.count())
    tiles = tiles_of(prints, sections)
    index = tiles.select("tile", "key")
    steps = index.select(F.col("tile").alias("one"), F.col("key").alias("from"), F.explode(F.lit(key_steps(sections, radius))).alias("step"))
    pairs = saved(steps.join(index, F.col("from") + F.col("step") == F.col("key")).where("step > 0 or one <= tile").select("one", F.col("tile").alias("other")))
    # Pairs are dealt out before the members join them, so work on large groups is spread.
    dealt = pairs.repartition(-(-pairs.count() // TASK_PAIRS) or 1, "one", "other")
    both = dealt.join(tiles.select(F.col("tile").alias("one"), F.col("members").alias("left")), "one").join(
        tiles.select(F.col("tile").alias("other"), F.col("members").alias("right")), "other").select("left", "right")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [close_pairs(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), radius) for a, b in zip(batch["left"], batch["right"], strict=True)]
            a, b = (np.concatenate([np.empty(0, np.uint64), *side]).view(np.int64) for side in (zip(*found, strict=True) if found else ((), ())))
            yield pd.DataFrame({"a": a, "b": b})

    return saved(both.mapInPandas(compare, "a long, b long"))


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest
    key that can be reached over links, the row's own included. Texts that are
    null or have no words have fingerprint zero and link like any other. A row
    without a key takes the smallest of its group, null if there is none.
    """
    rows = saved(docs.select(F.col(key).alias("doc"), fingerprint(F.col(text)).alias("print")))
    distinct = saved(rows.groupBy("print").agg(F.min("doc").alias("first"), F.count("*").alias("copies")))
    groups = saved(connected_components(close_links(distinct.select("print"), radius)))
    grouped = distinct.join(groups, F.col("print") == F.col("node"), "left").select("print", "first", "copies", "component")
    least = saved(grouped.where("component is not null").groupBy("component").agg(F.min("first").alias("least")))
    # Most fingerprints belong to one document only, whose key is its component.
    shared = saved(grouped.join(least, "component", "left").where("component is not null or copies > 1").select(
        "print", F.coalesce("least", "first").alias("least")))
    return rows.join(shared, "print", "left").select(
        F.col("doc").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.coalesce("least", "doc").alias("component_id"))


def document_simhashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(spark.read.parquet(table_path(data_dir, "documents")))
