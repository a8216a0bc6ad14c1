"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if it holds most of the item's words in
common passages, in whatever order the passages come. Seeds (short word runs,
hashed by a rolling Karp-Rabin polynomial) are joined with those of the
benchmark. Where a document and an item share seeds, the longest common passage
that overlaps no earlier one is marked, again and again, until none of seed
length is left; the share of the item's words that were marked is its coverage.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.text import MIX, WordHashes, shingle_hashes
from parcelflow.session import table_path

SEED_WORDS = 5
COVERAGE = 0.6
# Benchmark characters that one pass over the documents looks for. A larger
# benchmark takes more passes.
PASS_CHARACTERS = 20_000_000
# Pairs of equal seeds of a text and an item that are listed at once. Texts that
# repeat themselves have more; their passages are looked for by length instead.
LISTED_PAIRS = 1_000_000
# Punctuation separates words; all else but ASCII white space belongs to them.
PLAIN = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of a text without ASCII punctuation, A-Z in lower case."""
    return (text or "").encode().translate(PLAIN).lower().split()


def spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Consecutive numbers from each of ``begins``, as many as ``counts`` says."""
    return np.repeat(begins - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())


def runs(places: np.ndarray, items: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Maximal common passages (length, place in the text, place in the item)
    from the places of shared seeds."""
    diagonal = places - items
    order = np.lexsort((places, diagonal))
    places, items, diagonal = places[order], items[order], diagonal[order]
    cuts = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(places) != 1)) + 1
    starts = np.append(0, cuts)
    lengths = np.diff(np.append(starts, len(places))) + seed - 1
    return list(zip(lengths.tolist(), places[starts].tolist(), items[starts].tolist(), strict=True))


def tiled_words(common: list[tuple[int, int, int]], item_size: int, seed: int) -> int:
    """Words of the item that greedy string tiling marks.

    The longest passage goes first. One that overlaps earlier tiles is cut to
    its unmarked stretches, which wait for their turn.
    """
    text_marked: set[int] = set()
    item_marked = np.zeros(item_size, bool)
    queue = [(-length, place, item) for length, place, item in common]
    heapq.heapify(queue)
    while queue and not item_marked.all():
        length, place, item = heapq.heappop(queue)
        free = ~item_marked[item:item - length] & np.fromiter(
            (place + k not in text_marked for k in range(-length)), bool, -length)
        if free.all():
            item_marked[item:item - length] = True
            text_marked.update(range(place, place - length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - begin >= seed:
                heapq.heappush(queue, (begin - end, place + begin, item + begin))
    return int(item_marked.sum())


class PassageHashes:
    """Hashes of all passages of any one length, from running sums."""

    def __init__(self, words: np.ndarray):
        steps = np.arange(len(words)) > 0
        back = np.uint64(pow(int(MIX), -1, 1 << 64))
        self.sums = np.append(np.uint64(0), np.cumsum(words * np.cumprod(np.where(steps, MIX, np.uint64(1)))))
        self.back = np.cumprod(np.where(steps, back, np.uint64(1)))

    def of(self, length: int) -> np.ndarray:
        return (self.sums[length:] - self.sums[:-length]) * self.back[:len(self.sums) - length]


def tiled_by_length(text: np.ndarray, item: np.ndarray, seed: int) -> int:
    """The same as :func:`tiled_words` from the hashed words, without a list of
    common passages: memory and the time for a tile grow with the texts, not
    with the number of places where they agree."""
    sides = [(PassageHashes(words), np.zeros(len(words), bool)) for words in (text, item)]

    def common(length: int) -> tuple[int, int] | None:
        """First places of an unmarked common passage."""
        free = []
        for hashes, marked in sides:
            before = np.append(0, np.cumsum(marked))
            places = np.flatnonzero(before[length:] == before[:-length])
            free.append((places, hashes.of(length)[places]))
        (places, values), (item_places, item_values) = free
        shared = np.isin(values, item_values)
        if not shared.any():
            return None
        first = shared.argmax()
        return places[first], item_places[(item_values == values[first]).argmax()]

    longest = min(len(text), len(item))
    while longest >= seed:
        least = seed - 1
        while least < longest:
            length = (least + longest + 1) // 2
            if common(length):
                least = length
            else:
                longest = length - 1
        while longest >= seed and (found := common(longest)):
            for (_, marked), place in zip(sides, found, strict=True):
                marked[place:place + longest] = True
        longest -= 1
    return int(sides[1][1].sum())


class Benchmark:
    """The seeds of some benchmark items, sorted, with item and place of each."""

    def __init__(self, ids: list[int], texts: list[str | None], seed: int):
        self.ids, self.hashes, self.seed = ids, WordHashes(), seed
        words = [self.hashes.of(words_of(t)) for t in texts]
        self.words = words
        # Items shorter than a seed, by length and hash.
        self.short: dict[int, dict[int, list[int]]] = {}
        for k, w in enumerate(words):
            if 0 < len(w) < seed:
                self.short.setdefault(len(w), {}).setdefault(int(shingle_hashes(w, len(w))[0]), []).append(k)
        seeds = [shingle_hashes(w, seed) if len(w) >= seed else w[:0] for w in words]
        counts = [len(s) for s in seeds]
        every = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.seeds = every[order]
        self.items = np.repeat(np.arange(len(ids)), counts)[order]
        self.places = np.concatenate([*(np.arange(c) for c in counts), np.empty(0, np.int64)]).astype(np.int64)[order]

    def leaks(self, text: str | None, coverage: float) -> Iterator[tuple[int, float]]:
        """(item id, coverage) of each item that ``text`` covers well enough."""
        words = self.hashes.of(words_of(text))
        for length, known in self.short.items():
            if len(words) >= length:
                found = set(shingle_hashes(words, length).tolist()) & known.keys()
                yield from ((self.ids[k], 1.0) for value in found for k in known[value])
        own = shingle_hashes(words, self.seed)
        if not len(own) or not len(self.seeds):
            return
        first = np.searchsorted(self.seeds, own)
        hit = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == own)
        if not len(hit):
            return
        # Each seed's places in the text lie side by side, and each place in the
        # benchmark is looked at once, however often the text repeats its seed.
        hit = hit[np.argsort(own[hit], kind="stable")]
        seeds, begins, copies = np.unique(own[hit], return_index=True, return_counts=True)
        first = np.searchsorted(self.seeds, seeds)
        many = np.searchsorted(self.seeds, seeds, side="right") - first
        at = spread(first, many)
        begins, copies = np.repeat(begins, many), np.repeat(copies, many)
        order = np.argsort(self.items[at], kind="stable")
        found, starts = np.unique(self.items[at][order], return_index=True)
        for item, rows in zip(found.tolist(), np.split(order, starts[1:]), strict=True):
            size, seed, places = len(self.words[item]), self.seed, self.places[at[rows]]
            # The marked words can't exceed those that shared seeds reach.
            reached = np.zeros(size + 1, np.int64)
            np.add.at(reached, places, 1)
            np.add.at(reached, np.minimum(places + seed, size), -1)
            if (np.cumsum(reached)[:size] > 0).sum() < coverage * size:
                continue
            if copies[rows].sum() > LISTED_PAIRS:
                share = tiled_by_length(words, self.words[item], seed) / size
            else:
                common = runs(hit[spread(begins[rows], copies[rows])], np.repeat(places, copies[rows]), seed)
                share = tiled_words(common, size, seed) / size
            if share >= coverage:
                yield self.ids[item], share


def _parts(benchmark: DataFrame, item: str, item_text: str, seed: int) -> Iterator[Broadcast]:
    """The items of ``benchmark`` in parts of bounded size, one for each pass
    over the documents."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("body")).where(F.length("body") > 0)
    passes = -(-(items.agg(F.sum(F.length("body"))).first()[0] or 0) // PASS_CHARACTERS) or 1
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(passes)) == part).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark([r.item for r in rows], [r.body for r in rows], seed))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text", seed: int = SEED_WORDS,
                    coverage: float = COVERAGE) -> DataFrame:
    """(key, item, coverage) for every document and benchmark item of which
    the document's common passages cover at least ``coverage`` of the words.

    Items shorter than a seed must occur as they are, anywhere in a text. Null or
    empty texts and items leak nothing. Each pass over the documents looks for
    a part of the benchmark of bounded size.
    """
    kinds = dict(docs.dtypes)[key], dict(benchmark.dtypes)[item]
    found = None
    for known in _parts(benchmark, item, item_text, seed):
        def tile(batches: Iterator[pd.DataFrame], known=known) -> Iterator[pd.DataFrame]:
            for batch in batches:
                leaks = [(k, i, c) for k, body in zip(batch["k"], batch["body"], strict=True) for i, c in known.value.leaks(body, coverage)]
                if leaks:
                    yield pd.DataFrame(leaks, columns=["k", "i", "coverage"])

        part_found = docs.select(F.col(key).cast("string").alias("k"), F.col(text).alias("body")).where(F.length("body") > 0).mapInPandas(
            tile, "k string, i string, coverage double")
        found = part_found if found is None else found.union(part_found)
    return found.select(F.col("k").cast(kinds[0]).alias(key), F.col("i").cast(kinds[1]).alias(item), "coverage")


def _leaks_any(text: Column, known: Broadcast) -> Column:
    """Whether ``text`` holds any item of ``known``."""
    @F.arrow_udf("boolean")
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([any(True for _ in known.value.leaks(x.as_py(), COVERAGE)) for x in texts], pa.bool_())

    return leaks(text)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much
    of it the document covers."""
    return benchmark_leaks(spark.read.parquet(table_path(data_dir, "documents")),
                           spark.read.parquet(table_path(data_dir, "benchmark")))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Each row is judged by its own
    text, as ids can be null or repeated."""
    for known in _parts(spark.read.parquet(table_path(data_dir, "benchmark")), "item_id", "text", SEED_WORDS):
        docs = docs.where(~_leaks_any(F.col("text"), known))
    return docs
