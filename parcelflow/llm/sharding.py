"""Shards of nearly equal bytes by a histogram sort.

Rows are ordered by a hash of their text and then of their key, so equal texts
lie side by side. Exact byte counts below candidate boundaries show between
which two of them each shard has to end; only there the candidates are refined,
until every boundary is close enough to its target. Then the rows are exchanged
once, straight into sorted shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.session import saved, table_path, work_path

# Key digits from the highest on: (column, bits to the right of the digit).
# Each round refines by one digit, so it counts at most 4,096 cells per boundary.
DIGITS = (("text_hash", 20), ("text_hash", 8), ("text_hash", 0),
          ("key_hash", 51), ("key_hash", 39), ("key_hash", 27), ("key_hash", 15), ("key_hash", 3), ("key_hash", 0))


def _prefix(level: int) -> tuple[Column, Column]:
    """The key's digits down to ``level``, as two numbers."""
    column, shift = DIGITS[level]
    own = F.shiftrightunsigned(column, shift)
    return (own, F.lit(0).cast("long")) if column == "text_hash" else (F.col("text_hash"), own)


# Columns that a run needs for itself.
WORK_COLUMNS = ("text_hash", "key_hash", "part", "place", "offset")


def splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys at which shards 1 to ``shards`` - 1 begin.

    ``keys`` has ``text_hash`` (32 bits), ``key_hash`` (63 bits) and ``size``. A
    boundary is accepted within ``tolerance`` (a share of a shard) of its target,
    or when no further digit is left.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total:
        return []
    allowed = tolerance * total / shards
    # Target bytes -> digits found so far and bytes below them.
    waiting = {k * total / shards: (None, 0) for k in range(1, shards)}
    found: dict[float, tuple[int, int]] = {}
    for level, (column, shift) in enumerate(DIGITS):
        if not waiting:
            break
        rows = keys
        if level:
            high, low = _prefix(level - 1)
            wanted = keys.sparkSession.createDataFrame(list({p for p, _ in waiting.values()}), "high long, low long")
            rows = keys.withColumns({"high": high, "low": low}).join(F.broadcast(wanted), ["high", "low"], "left_semi")
        parent = _prefix(level - 1) if level else (F.lit(0), F.lit(0))
        own = _prefix(level)
        cells = sorted(map(tuple, rows.groupBy(parent[0].alias("ph"), parent[1].alias("pl"), own[0].alias("high"), own[1].alias("low"))
                           .agg(F.sum("size").alias("size")).collect()))
        still = {}
        for target, (prefix, below) in waiting.items():
            for ph, pl, high, low, size in cells:
                if prefix not in (None, (ph, pl)):
                    continue
                if below + size >= target:
                    break
                below += size
            after = below + size - target < target - below
            if min(target - below, below + size - target) <= allowed or level == len(DIGITS) - 1:
                found[target] = ((high + after) << shift, 0) if column == "text_hash" else (high, (low + after) << shift)
            else:
                still[target] = ((high, low), below)
        waiting = still
    return [found[k] for k in sorted(found)]


def shard_rows(rows: DataFrame, key: str, text: str, shards: int, path: str, tolerance: float = 0.002) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet in ``shards`` folders of nearly equal
    size, and return them with ``shard`` and ``slot`` (0, 1, ... in each shard).

    A row's size is the UTF-8 bytes of its text plus 1. Null texts count as
    empty. Equal texts stay in one shard unless a boundary has to fall among
    them. Columns named ``shard`` or ``slot`` are replaced, and those that have one of
    the ``WORK_COLUMNS``' names are left out; rename them first to keep them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = rows.drop("shard", "slot", *WORK_COLUMNS).withColumns({
        "text_hash": F.shiftrightunsigned(F.xxhash64(body), 32), "key_hash": F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 1)})
    keys = saved(keyed.select("text_hash", "key_hash", (F.octet_length(body) + F.lit(1).cast("long")).alias("size")))
    begins = splitters(keys, shards, tolerance)
    shard = F.lit(0)
    for high, low in begins:
        shard += ((F.col("text_hash") > high) | ((F.col("text_hash") == high) & (F.col("key_hash") >= low))).cast("int")
    placed = (keyed.withColumn("shard", shard).repartitionByRange("text_hash", "key_hash").sortWithinPartitions("shard", "text_hash", "key_hash")
              .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
              .drop("text_hash", "key_hash"))
    placed.write.partitionBy("shard").parquet(path)
    written = rows.sparkSession.read.schema(placed.schema).parquet(path)
    # One row per task and shard: where the task's rows of that shard begin.
    runs = sorted(map(tuple, written.groupBy("shard", "part").agg(F.min("place"), F.count("*")).collect()))
    offsets, last, slot = [], None, 0
    for number, part, first, count in runs:
        slot = slot if number == last else 0
        offsets.append((number, part, slot - first))
        last, slot = number, slot + count
    if not offsets:
        return written.withColumn("slot", F.col("place")).drop("part", "place")
    table = rows.sparkSession.createDataFrame(offsets, "shard int, part int, offset long")
    return written.join(F.broadcast(table), ["shard", "part"]).withColumn("slot", F.col("place") + F.col("offset")).drop("part", "place", "offset")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, in shards of nearly equal bytes."""
    placed = shard_rows(spark.read.parquet(table_path(data_dir, "documents")), "doc_id", "text", shards, work_path(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
