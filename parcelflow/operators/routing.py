"""Stop sequencing for every van-day in one job.

Each stop lies on a line at its distance from the depot, D = distance in
tenths of a km. Leaving the depot for a stop costs twice its distance,
moving between stops costs their difference and returning costs the last
stop's distance (all in hundredths of a km). Any closed tour then costs at
least 10 * (D_min + 2 * D_max), and visiting the stops in ascending distance
reaches that bound, so a window ordered by distance replaces a general
solver and every van-day is sequenced in parallel with exact integer costs.

Groups are capped (8 stops by default), so per-group work is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["van_id", "date"]


def first_stops(stops: DataFrame, cap: int = 8, order: str = "record_seq",
                distance: str = "distance_km") -> DataFrame:
    """The first ``cap`` stops of each van-day in feed order, numbered from 1.

    ``row_number() <= cap`` lets each task keep only its first ``cap`` rows
    per group before the shuffle (WindowGroupLimit), so even the busiest
    van-day moves at most ``cap`` rows per task.
    """
    w = Window.partitionBy(*GROUP).orderBy(F.col(order))
    numbered = stops.withColumn("stop_no", F.row_number().over(w)).where(F.col("stop_no") <= cap)
    tenths = F.rint(F.col(distance) * 10.0)
    return numbered.select(*GROUP, F.col("stop_no").cast("int"), order, "delivery_id",
                           (tenths / 10.0).alias("stop_km"), tenths.cast("long").alias("pos"))


def cost_matrix(first: DataFrame) -> DataFrame:
    """All (k+1)^2 arc costs of each van-day, depot = node 0 at position 0.

    The capped stops of a group are gathered into one small array and the
    pairs are generated from it, so no join is needed.
    """
    nodes = first.groupBy(*GROUP).agg(
        F.collect_list(F.struct(F.col("stop_no").alias("node"), F.col("pos"))).alias("_nodes"))
    nodes = nodes.withColumn("_nodes", F.concat(
        F.array(F.struct(F.lit(0).alias("node"), F.lit(0).cast("long").alias("pos"))), F.col("_nodes")))
    pairs = nodes.select(*GROUP, F.explode(F.flatten(F.transform(
        "_nodes", lambda a: F.transform("_nodes", lambda b: F.struct(
            a["node"].alias("from_node"), b["node"].alias("to_node"),
            (F.lit(10) * F.abs(a["pos"] - b["pos"])
             + F.when(a["node"] == 0, F.lit(10) * b["pos"]).otherwise(F.lit(0))).alias("cost")))))).alias("_p"))
    return pairs.select(*GROUP, F.col("_p.from_node").cast("int").alias("from_node"),
                        F.col("_p.to_node").cast("int").alias("to_node"),
                        F.col("_p.cost").cast("long").alias("cost"))


def sequence(first: DataFrame) -> DataFrame:
    """Visit order per van-day: ascending position, ties by stop number.

    Also returns each stop's leg cost (from the previous node, or from the
    depot with its surcharge) and the return cost on the last stop.
    """
    w = Window.partitionBy(*GROUP).orderBy(F.col("pos"), F.col("stop_no"))
    seq = first.withColumn("visit", F.row_number().over(w).cast("int"))
    prev = F.lag("pos", 1).over(w)
    last = F.lead("pos", 1).over(w).isNull()
    leg = F.when(prev.isNull(), F.lit(20) * F.col("pos")).otherwise(F.lit(10) * F.abs(F.col("pos") - prev))
    back = F.when(last, F.lit(10) * F.col("pos")).otherwise(F.lit(0))
    return seq.withColumn("leg_cost", (leg + back).cast("long"))


def tours(seq: DataFrame) -> DataFrame:
    """One closed tour per van-day: [0, stops in visit order, 0] and its cost."""
    grouped = seq.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("int").alias("stops"),
        F.array_sort(F.collect_list(F.struct("visit", "stop_no"))).alias("_v"),
        F.sum("leg_cost").cast("long").alias("cost"))
    tour = F.concat(F.array(F.lit(0)), F.transform("_v", lambda s: s["stop_no"]), F.array(F.lit(0)))
    return grouped.select(*GROUP, "stops", tour.cast("array<int>").alias("tour"), "cost")
