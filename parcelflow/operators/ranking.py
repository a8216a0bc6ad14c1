"""Global ranks without a single-partition window.

``row_number().over(Window.orderBy(...))`` sends every row to one task. Here
rows are range-partitioned on the order columns, saved to the checkpoint
folder so partition numbers stay fixed, numbered inside each partition, and
shifted by the row counts of all earlier partitions (a table with one row
per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import saved


def global_row_index(df: DataFrame, order: Sequence[str], name: str = "row_index") -> DataFrame:
    """Add a 0-based position of each row in ``order`` (ascending; nulls first).

    Ties in ``order`` are numbered in an unspecified but fixed order.
    """
    order = list(order)
    ranged = saved(df.repartitionByRange(*order).withColumn("_p", F.spark_partition_id()))
    local = ranged.withColumn(
        "_l", F.row_number().over(Window.partitionBy("_p").orderBy(*order)) - F.lit(1))
    per_part = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_pc"))
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_pc").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_pc")
    # One row per partition: a bounded table, broadcast by construction.
    out = local.join(F.broadcast(offsets), on="_p")
    return out.withColumn(name, (F.col("_off") + F.col("_l")).cast("long")).drop("_p", "_l", "_off")


def ordinal_codes(df: DataFrame, label: str, code: str = "code", null_code: int = -1) -> DataFrame:
    """One row per distinct value of ``label`` with its 0-based position in
    sorted (Unicode code point) order; null gets ``null_code``."""
    labels = df.select(label).distinct()
    known = global_row_index(labels.where(F.col(label).isNotNull()), [label], code)
    unknown = labels.where(F.col(label).isNull()).select(label, F.lit(null_code).cast("long").alias(code))
    return known.unionByName(unknown).withColumn(code, F.col(code).cast("int"))


def missing_runs(df: DataFrame, number: str, kept: str) -> DataFrame:
    """(first, last, listed): the longest runs of consecutive whole numbers that
    aren't ``kept``, between the lowest and the highest of ``df``.

    Runs of numbers that ``df`` lists without ``kept`` are told apart from runs
    that it lacks, which may span billions. ``number`` must be distinct. Numbers
    are cut into ranges that are searched side by side. Only runs at the ends of a
    range, two at most, can go on in the next and are put together at the end.
    """
    rows = saved(df.select(F.col(number).alias("number"), F.col(kept).alias("kept")).repartitionByRange("number")
                 .withColumn("part", F.spark_partition_id()))
    ends = rows.groupBy("part").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    # One row per range.
    ends = ends.withColumn("before", F.lag("high").over(Window.orderBy("part")))
    in_part = Window.partitionBy("part").orderBy("number")
    before = F.coalesce(F.lag("number").over(in_part), "before")
    gaps = rows.join(F.broadcast(ends), "part").select((before + 1).alias("first"), (F.col("number") - 1).alias("last"))
    dropped = rows.where(~F.col("kept")).withColumn("run", F.col("number") - F.row_number().over(in_part))
    runs = saved(dropped.groupBy("part", "run").agg(F.min("number").alias("first"), F.max("number").alias("last")).join(F.broadcast(ends), "part"))
    at_end = (F.col("first") == F.col("low")) | (F.col("last") == F.col("high"))
    order = Window.orderBy("first")
    joined = runs.where(at_end).withColumn("new", (F.col("first") != F.lag("last").over(order) + 1).cast("int"))
    joined = joined.withColumn("run", F.sum(F.coalesce("new", F.lit(1))).over(order)).groupBy("run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    listed = runs.where(~at_end).select("first", "last").union(joined.select("first", "last"))
    return gaps.where("first <= last").withColumn("listed", F.lit(False)).union(listed.withColumn("listed", F.lit(True)))
