"""How many members of a group are busy at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.session import saved

DAY_MICROS = 86_400_000_000


def busiest_moments(df: DataFrame, group: str, member: str, start: str, end: str, cells: int = 288) -> DataFrame:
    """(group, date, peak, peak_start, peak_minutes): the most members of a group
    that are busy at one moment of each date, when that is first the case, and for
    how many minutes in all.

    Each row keeps its member busy from ``start`` (included) to ``end`` (excluded);
    rows of one member that overlap or touch act as one. Rows that are cut by
    midnight count on both dates. Rows without a member, a start or a later end are
    left out.

    A day is cut into ``cells``. How many members enter a cell busy follows from one
    total per earlier cell, so the moments of a group's day are counted side by side.
    """
    last = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col(end)))
    dated = df.where(F.col(member).isNotNull() & (F.col(start) < F.col(end))).withColumn("date", F.explode(F.sequence(F.to_date(start), last)))
    midnight = F.col("date").cast("timestamp_ntz")
    spans = dated.select(group, "date", member, F.greatest(F.lit(0), F.timestamp_diff("MICROSECOND", midnight, F.col(start))).alias("begin"),
                         F.least(F.lit(DAY_MICROS), F.timestamp_diff("MICROSECOND", midnight, F.col(end))).alias("finish"))
    # Of spans that begin together the longest covers the others. This leaves few
    # rows even of a member with a large share of them.
    spans = spans.groupBy(group, "date", member, "begin").agg(F.max("finish").alias("finish"))
    earlier = Window.partitionBy(group, "date", member).orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    pieces = spans.withColumn("begin", F.greatest("begin", F.max("finish").over(earlier))).where("begin < finish")
    moments = pieces.select(group, "date", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("finish").alias("at"), F.lit(-1).alias("change")))))
    width = DAY_MICROS // cells
    changes = saved(moments.where(F.col("at") < DAY_MICROS).groupBy(group, "date", "at").agg(F.sum("change").alias("change"))
                    .withColumn("cell", F.floor(F.col("at") / width)))
    # Every cell has a moment at its start, so that each lasts until the next or the cell's end.
    starts = changes.select(group, "date").distinct().withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))))
    totals = changes.groupBy(group, "date", "cell").agg(F.sum("change").alias("total"))
    before = Window.partitionBy(group, "date").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    entering = starts.join(totals, [group, "date", "cell"], "left").select(
        group, "date", (F.col("cell") * width).alias("at"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("change"), "cell")
    within = Window.partitionBy(group, "date", "cell").orderBy("at")
    counted = changes.unionByName(entering).groupBy(group, "date", "cell", "at").agg(F.sum("change").alias("change")).select(
        group, "date", "at", F.sum("change").over(within).alias("peak"),
        (F.coalesce(F.lead("at").over(within), (F.col("cell") + 1) * width) - F.col("at")).alias("lasts"))
    levels = counted.groupBy(group, "date", "peak").agg(F.min("at").alias("at"), F.sum("lasts").alias("lasts"))
    return levels.groupBy(group, "date").agg(F.max(F.struct("peak", "at", "lasts")).alias("top")).select(
        group, "date", "top.peak", F.timestamp_add("MICROSECOND", F.col("top.at"), midnight).alias("peak_start"),
        (F.col("top.lasts") / 1_000_000.0 / 60.0).alias("peak_minutes"))
