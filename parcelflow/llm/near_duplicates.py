"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Shingles have one global order, rarest first. If two linked
documents keep enough of their first shingles (a prefix), the prefixes share
at least one; lengthened by k - 1 shingles, they share at least k. Each document
lengthens its prefix as far as its estimated candidates make that worth while,
and a pair is verified only if it shares as many prefix shingles as the two
lengths ask for. No link is lost, whatever lengths are chosen.

Groups of copies can be large, so pairs within a group are never listed:

* documents with equal sets are one class, represented by its smallest id;
* each representative is first compared with a hub, a document that shares
  most of its prefix;
* after that, only pairs that aren't known to be connected yet are candidates;
* if documents have many candidates each, a few are verified first, and pairs that
  these connect are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.llm.components import connected_components
from parcelflow.llm.steps import saved
from parcelflow.llm.text import WordHashes, shingle_hashes
from parcelflow.session import table_path

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
# Shingles counted together when looking for frequent ones, and the repeats
# within such a block from which one is reported.
BLOCK_SHINGLES, BLOCK_REPEATS = 2_000_000, 2
# The frequency table is broadcast, so it keeps this many, the most frequent.
FREQUENT_SHINGLES = 1_000_000
MOST_SHARED = 6
# Work to verify a pair, as a multiple of the work to list it once.
VERIFY_COST = 20.0
# Candidates per document from which they are verified in turns.
CANDIDATES_AT_ONCE = 3
# Documents are compared with one hub after another while that finds links. It
# saves work only: pairs that are left are all listed.
HUB_TURNS = 6
PROFILE_TYPE = "struct<n:int,set_key:binary,left:int,rare:array<long>,frequent:array<long>>"


def shingle_set(text: str | None, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text. Words are runs of characters
    other than ASCII white space, with A-Z in lower case. A text shorter than a
    shingle is one shingle; without words there is none."""
    return np.unique(shingle_hashes(hashes.of((text or "").encode().lower().split()), size))


def frequent_shingles(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents share, and roughly how many.

    Every text is counted. Shingles are counted exactly within blocks; those
    that repeat in a block are summed over all blocks. The counts only order
    shingles and choose prefix lengths, so they needn't be exact.
    """
    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, block, size = WordHashes(), [], 0

        def report() -> pd.DataFrame:
            value, count = np.unique(np.concatenate(block), return_counts=True) if block else (np.empty(0, np.uint64),) * 2
            often = count >= BLOCK_REPEATS
            return pd.DataFrame({"shingle": value[often].view(np.int64), "n": count[often].astype(np.int64)})

        for batch in batches:
            for body in batch["body"]:
                block.append(shingle_set(body, hashes))
                size += len(block[-1])
                if size >= BLOCK_SHINGLES:
                    yield report()
                    block, size = [], 0
        yield report()

    counted = saved(docs.select(F.col(text).alias("body")).mapInPandas(repeated, "shingle long, n long")
                    .groupBy("shingle").agg(F.sum("n").alias("n")))
    found = _most_frequent(counted, FREQUENT_SHINGLES).toArrow()
    value, count = found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(value)
    return value[order], count[order]


def _most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``counted``, those with the highest ``n``.

    Rows are first counted by the size of ``n``, in steps of an eighth of a
    power of two, so nothing is sorted and only those totals reach the driver.
    """
    level = F.floor(8 * F.log2("n"))
    room = most
    for step, rows in counted.groupBy(level.alias("step")).agg(F.count("*")).orderBy(F.desc("step")).collect():
        if rows > room:
            part = F.pmod("shingle", F.lit(1 << 20)) < int((1 << 20) * room / rows)
            return counted.where((level > step) | ((level == step) & part))
        room -= rows
    return counted


def prefix(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The prefix of a document whose ``shingles`` are sorted rarest first.

    With k shared shingles asked for, the prefix is k - 1 longer and lists more
    candidates, of which about one in k needs to be verified.
    """
    size = len(shingles)
    overlap = -(-percent * size // 100)
    most = min(MOST_SHARED, overlap)
    listed = np.cumsum(counts)[size - overlap:size - overlap + most]
    asked = np.arange(1, most + 1)
    shared = int(np.argmin(listed + VERIFY_COST * listed / asked ** 2)) + 1
    return shingles[:size - overlap + shared]


def _profile(text: Column, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> Column:
    """Set size, digest of the set, shared shingles asked for and prefix of each
    text; the prefix comes in two parts, rare and frequent shingles."""
    table = SparkSession.active().sparkContext.broadcast(frequent)

    @F.arrow_udf(PROFILE_TYPE)
    def profile(texts: pa.Array) -> pa.Array:
        (known, often), hashes, rows = table.value, WordHashes(), []
        for item in texts:
            own = shingle_set(item.as_py(), hashes)
            if not len(own):
                rows.append((0, b"", 0, [], []))
                continue
            counts = np.ones(len(own), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                counts = np.where(known[at] == own, often[at], 1)
            order = np.argsort(counts, kind="stable")
            first = prefix(own[order], counts[order], percent)
            rare = int(np.searchsorted(counts[order][:len(first)], 1, side="right"))
            first = first.view(np.int64)
            rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()), len(own) - len(first), first[:rare], first[rare:]))
        n, key, left, rare, common = zip(*rows, strict=True) if rows else ([],) * 5
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int32()), pa.array(key, pa.binary()), pa.array(left, pa.int32()),
             pa.array(rare, pa.list_(pa.int64())), pa.array(common, pa.list_(pa.int64()))],
            ["n", "set_key", "left", "rare", "frequent"])

    return profile(text)


@F.arrow_udf(T.BinaryType())
def _packed_set(texts: pa.Array) -> pa.Array:
    hashes = WordHashes()
    return pa.array([shingle_set(x.as_py(), hashes).tobytes() for x in texts], pa.binary())


@F.arrow_udf(T.LongType())
def _intersection(left: pa.Array, right: pa.Array) -> pa.Array:
    def common(a: bytes, b: bytes) -> int:
        one, other = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        return int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())
    return pa.array([common(a.as_py(), b.as_py()) for a, b in zip(left, right, strict=True)], pa.int64())


def _fits(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _overlap(sizes: Column, percent: int) -> Column:
    """Shingles that two linked documents have in common at least, given the
    sum of their set sizes."""
    return F.ceil(percent * sizes / F.lit(100.0 + percent) - 1e-6)


def _asked(n_a: str, left_a: str, n_b: str, left_b: str, percent: int) -> Column:
    """Prefix shingles that linked documents share at least: the overlap that
    their sizes ask for, less what the shingles left out of a prefix can give."""
    return _overlap(F.col(n_a) + F.col(n_b), percent) - F.greatest(left_a, left_b)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) of ``pairs`` whose whole sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("own").alias("own_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("own").alias("own_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", _intersection("own_a", "own_b"))
    union = (F.octet_length("own_a") + F.octet_length("own_b")) / 8 - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select("a", "b")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for each row of ``docs``.

    ``component_id`` is the smallest key that can be reached over links, the
    row's own included. Texts that are null or have no words have 0 shingles
    and link with nothing. ``key`` must be unique and not null.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))
    found = docs.select("doc", _profile(F.col("body"), frequent_shingles(docs, "body"), percent).alias("p")).select("doc", "p.*")
    profiles = saved(found.withColumn("size", F.col("n")))
    classes = profiles.where("n > 0").groupBy("set_key").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    repeated = saved(classes.where("copies > 1").select("set_key", "first"))
    members = profiles.select("doc", "n", "set_key").join(repeated, "set_key", "left").select(
        "doc", "n", F.coalesce("first", "doc").alias("first"))
    copies = saved(members.where("doc != first").select("doc", "first"))
    posting = profiles.join(copies, "doc", "left_anti").select("doc", "n", "left", F.size("rare").alias("alone"), "rare", "frequent")

    # A rare shingle matters only if another document has it too. Frequent ones
    # are known to be shared and needn't be gathered to find out.
    rare = posting.select("doc", "n", "left", "alone", F.posexplode("rare").alias("at", "shingle"))
    rare = rare.withColumn("holders", F.count("*").over(Window.partitionBy("shingle"))).where("holders > 1").drop("holders")
    common = posting.select("doc", "n", "left", "alone", F.posexplode("frequent").alias("at", "shingle"))
    shared = saved(rare.union(common.select("doc", "n", "left", "alone", F.col("at") + F.col("alone"), "shingle")))

    links = labels = None
    for turn in range(HUB_TURNS):
        hubs = _hub_pairs(shared, labels, turn, percent)
        new = saved(_linked(hubs, _sets_of(docs, hubs), percent))
        links = links.union(new) if links else new
        labels = saved(connected_components(links))
        if 10 * new.count() <= hubs.count():
            break
    links = _link_rest(docs, links, _pairs_between_groups(shared, labels, percent), percent)
    groups = saved(connected_components(links.union(copies.toDF("a", "b"))))
    return profiles.select("doc", "n").join(groups, F.col("doc") == F.col("node"), "left").select(
        F.col("doc").alias(key), F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component", "doc").alias("component_id"))


def _labelled(shared: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``shared`` with the label of each document's group so far."""
    if labels is None:
        return shared.withColumn("label", F.col("doc"))
    return shared.join(labels, F.col("doc") == F.col("node"), "left").select(
        *shared.columns, F.coalesce("component", "doc").alias("label"))


def _hub_pairs(shared: DataFrame, labels: DataFrame | None, turn: int, percent: int) -> DataFrame:
    """For each document one of another group with which it shares most of its
    prefix, among the hubs of its shingles. In the first turn, a shingle's hub is
    the document with the fewest rare shingles in its prefix: of near copies, that
    which was changed least, so it is close to most others. In later turns it is a
    pseudo-random one."""
    order = F.xxhash64("doc", F.lit(turn)) if turn else F.struct("alone", "doc")
    rows = saved(_labelled(shared, labels)) if turn else _labelled(shared, labels)
    hub = rows.groupBy("shingle").agg(F.min(F.struct(order.alias("order"), "doc", "n", "left", "label")).alias("hub"))
    pairs = rows.join(hub, "shingle").where((F.col("label") != F.col("hub.label")) & _fits("n", "hub.n", percent))
    counted = pairs.groupBy(F.col("doc").alias("a"), F.col("hub.doc").alias("b")).agg(
        F.count("*").alias("common"), F.first(_asked("n", "left", "hub.n", "hub.left", percent)).alias("asked"))
    return saved(counted.where("common >= asked").groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b")))


def _shared_passages(rows: DataFrame) -> DataFrame:
    """(holders, doc, n, label, at) of shingles whose documents have unequal labels.

    Shingles with the same documents, such as those of a shared passage, become one,
    which stands where the first of them stands in each document's prefix.
    """
    held = rows.groupBy("shingle").agg(F.bit_xor(F.xxhash64("doc")).alias("holders"), F.min("label").alias("low"), F.max("label").alias("high"))
    return rows.join(held.where("low < high").select("shingle", "holders"), "shingle").groupBy(
        "holders", "doc", "n", "label").agg(F.min("at").alias("at"))


def _pairs_between_groups(shared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Every candidate pair with unequal labels.

    The first shingle that two linked documents share can't stand late in
    either prefix, least of all in the smaller document's, or too few would be
    left to share. Pairs are listed by such shingles only, so a passage that
    many short documents hold lists none, and a passage lists the documents that
    share it once, however long it is. Of the documents with a shingle, the group
    with most is set apart: a pair with unequal labels has a document outside it.
    """
    rows = saved(_shared_passages(_labelled(shared, labels)))
    largest = rows.groupBy("holders", "label").agg(F.count("*").alias("docs")).groupBy("holders").agg(
        F.max_by("label", F.struct("docs", "label")).alias("most"))
    mixed = saved(rows.join(largest, "holders").withColumn("apart", F.col("label") != F.col("most")).drop("most"))
    small = mixed.where(F.col("n") - F.col("at") >= _overlap(2 * F.col("n"), percent)).alias("one")
    pairs = None
    for one, other in ((small.where("apart"), mixed), (small.where("not apart"), mixed.where("apart"))):
        part = one.alias("one").join(other.alias("other"), "holders").where(
            (F.col("one.label") != F.col("other.label"))
            & (F.struct("one.n", "one.doc") < F.struct("other.n", "other.doc"))
            & (F.least(F.col("one.n") - F.col("one.at"), F.col("other.n") - F.col("other.at"))
               >= _overlap(F.col("one.n") + F.col("other.n"), percent))
        ).select(F.col("one.doc").alias("a"), F.col("other.doc").alias("b"))
        pairs = part if pairs is None else pairs.union(part)
    pairs = saved(pairs.distinct())
    # At most a prefix of shingles per document.
    prefixes = saved(shared.groupBy("doc", "n", "left").agg(F.collect_list("shingle").alias("prefix")))
    one, other = prefixes.alias("one"), prefixes.alias("other")
    both = pairs.join(one, F.col("a") == F.col("one.doc")).join(other, F.col("b") == F.col("other.doc"))
    return saved(both.where(F.size(F.array_intersect("one.prefix", "other.prefix"))
                            >= _asked("one.n", "one.left", "other.n", "other.left", percent)).select("a", "b"))


def _link_rest(docs: DataFrame, links: DataFrame, rest: DataFrame, percent: int) -> DataFrame:
    """``links`` and enough links among the candidates ``rest`` to connect all
    documents that they connect.

    While documents have many candidates each, some are verified, and then every
    pair is dropped whose documents are connected by now. A large group of near
    copies so costs about as many comparisons as it has texts. Pairs that don't
    link stay, so each turn verifies more than the last.
    """
    share = rest.select(F.explode(F.array("a", "b"))).distinct().count()
    while (count := rest.count()) > CANDIDATES_AT_ONCE * share:
        part = F.pmod(F.xxhash64("a", "b"), F.lit(1 << 30)) < (1 << 30) * share // count
        some = saved(rest.where(part))
        links = links.union(saved(_linked(some, _sets_of(docs, some), percent)))
        groups = saved(connected_components(links))
        left = rest.where(~part).join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
        rest = saved(left.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
        share *= 4
    return links.union(_linked(rest, _sets_of(docs, rest), percent))


def _sets_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Packed shingle sets of the documents in ``pairs``."""
    wanted = saved(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct())
    return saved(docs.join(wanted, "doc", "left_semi").select("doc", _packed_set("body").alias("own")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: similarity of 0.8 or more on
    5-word shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id.

    Rows are told apart by a number of their own, as ids can be null or repeated.
    It is saved with them, or it could change when they are read again.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicate_groups(rows, row).join(rows.select(row, "doc_id"), row)
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row)).alias("first")).select(f"first.{row}")
    return rows.join(first, row, "left_semi").select(*docs.columns)
