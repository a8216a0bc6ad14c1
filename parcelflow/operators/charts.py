"""The small tables behind distribution, box and trend charts.

Spark computes the numbers; drawing is left to whatever plots the tables.
Every table is built from aggregates, so its size is fixed by the chart
(30 bins, 200 grid points, one row per category), not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.joins import broadcast_if_small
from parcelflow.operators.quantiles import exact_quantiles, fence_columns
from parcelflow.session import saved


def as_scalars(one_row: DataFrame) -> dict:
    """Fields of a one-row frame as scalar-subquery columns.

    All fields come from one struct subquery; Spark runs identical
    subqueries once and reuses the result.
    """
    struct = one_row.select(F.struct(*one_row.columns).alias("_s")).scalar()
    return {c: struct[c] for c in one_row.columns}


def value_range(df: DataFrame, value: str, bins: int) -> DataFrame:
    """One row: n, sample std, lo, hi (widened by 0.5 each way when equal)
    and the bin width ``step = (hi - lo) / bins``."""
    stats = df.where(F.col(value).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(F.col(value)).alias("sd"),
        F.min(F.col(value)).cast("double").alias("_min"),
        F.max(F.col(value)).cast("double").alias("_max"))
    same = F.col("_min") == F.col("_max")
    lo = F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max"))
    return (stats.withColumn("lo", lo).withColumn("hi", hi)
            .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
            .drop("_min", "_max"))


def bin_of(x: Column, rng: dict, bins: int) -> Column:
    """Number of the equal-width bin that holds ``x``, over a :func:`value_range`.

    Bin i covers [lo + i*step, lo + (i+1)*step); the last bin is closed on
    the right. The index is computed as NumPy does, then moved by one where
    floating error put a value outside its bin's edges.
    """
    lo, hi, step = rng["lo"], rng["hi"], rng["step"]

    def edge(i):
        return F.when(i >= bins, hi).otherwise(lo + i.cast("double") * step)

    raw_idx = F.least(F.floor((x - lo) * (F.lit(float(bins)) / (hi - lo))), F.lit(bins - 1)).cast("int")
    return (F.when(x < edge(raw_idx), raw_idx - 1)
            .when((x >= edge(raw_idx + 1)) & (raw_idx != bins - 1), raw_idx + 1)
            .otherwise(raw_idx))


def grid_counts(df: DataFrame, key: str, x: str, y: str, bins: int = 30) -> DataFrame:
    """(key, x_bin, y_bin, x_start, y_start, count): rows per key and cell of a grid
    over the whole ranges of ``x`` and ``y``, for more points than can be drawn.
    Empty cells give no row; the result's size doesn't grow with ``df``."""
    ranges = {"x": as_scalars(value_range(df, x, bins)), "y": as_scalars(value_range(df, y, bins))}
    cells = df.select(key, *[bin_of(F.col(c).cast("double"), ranges[axis], bins).alias(f"{axis}_bin") for axis, c in (("x", x), ("y", y))])
    starts = [(r["lo"] + F.col(f"{axis}_bin").cast("double") * r["step"]).alias(f"{axis}_start") for axis, r in ranges.items()]
    return cells.groupBy(key, "x_bin", "y_bin").agg(F.count("*").alias("count")).select(key, "x_bin", "y_bin", *starts, "count")


def histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts (see :func:`bin_of`) with empty bins included."""
    rng = value_range(df, value, bins)
    x = F.col(value).cast("double")
    fixed = bin_of(x, as_scalars(rng), bins)
    counts = (df.where(x.isNotNull()).select(fixed.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi", "step")
    grid = grid.select(
        "bin",
        (F.col("lo") + F.col("bin").cast("double") * F.col("step")).alias("bin_start"),
        F.when(F.col("bin") == bins - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1).cast("double") * F.col("step")).alias("bin_end"))
    return (grid.join(counts, on="bin", how="left")
            .select(F.col("bin").cast("int"), "bin_start", "bin_end",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def gaussian_density(df: DataFrame, value: str, bins: int = 30, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from lo to
    hi, scaled by n * step to overlay the histogram counts.

    Bandwidth is Scott's rule, sample std * n^(-1/5). Equal values are
    merged first, so the work is (distinct values) x ``points`` kernel terms,
    generated per task and summed with a partial aggregate.
    """
    rng = value_range(df, value, bins)
    sc = as_scalars(rng)
    n, sd, lo, hi, step = sc["n"], sc["sd"], sc["lo"], sc["hi"], sc["step"]
    bandwidth = sd * F.pow(n.cast("double"), F.lit(-0.2))
    # A zero bandwidth (all values equal) gives no density; null, not an error.
    h = F.when(bandwidth != 0, bandwidth)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c")))
    spacing = (hi - lo) / F.lit(float(points - 1))
    terms = counts.select(F.posexplode(F.array_repeat(F.lit(0), points)).alias("point", "_z"), "v", "c")
    grid_x = F.when(F.col("point") == points - 1, hi).otherwise(lo + F.col("point").cast("double") * spacing)
    terms = terms.select("point", grid_x.alias("x"), (F.col("c") * F.exp(
        -F.pow((grid_x - F.col("v")) / h, 2) / 2.0)).alias("k"))
    sums = terms.groupBy("point", "x").agg(F.sum("k").alias("_s"))
    scale = step / (h * F.lit(math.sqrt(2.0 * math.pi)))
    density = F.when(h.isNotNull(), F.col("_s") * scale)
    return sums.select(F.col("point").cast("int"), "x", density.alias("density"))


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Quartiles, whiskers (most extreme data values within 1.5 IQR of the
    box) and the number of points beyond them, per category, with the
    category's 1-based position by ascending median (ties by name)."""
    # Saved and, if there are few categories, sent to the rows, which then stay where they are.
    q = broadcast_if_small(saved(exact_quantiles(df, [key], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
                                 .withColumns(fence_columns())))
    joined = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).join(q, on=key)
    v = F.col(value)
    whiskers = joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("whisker_high"),
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outliers"))
    out = q.select(key, "q1", "median", "q3").join(whiskers, on=key)
    # One row per category: a small table, so an unpartitioned rank is fine.
    position = F.row_number().over(Window.orderBy(F.col("median").asc_nulls_last(), F.col(key)))
    return out.select(key, position.cast("int").alias("position"), "n", "q1", "median", "q3",
                      "whisker_low", "whisker_high", F.col("outliers").cast("long"))


def pivot_grid(long: DataFrame, row: str, col: str, value: str, columns: Sequence[str],
               row_name: str = "variable") -> DataFrame:
    """Lay a long (row, col, value) table out as a grid with the given columns."""
    return (long.groupBy(F.col(row).alias(row_name)).pivot(col, list(columns))
            .agg(F.first(F.col(value))))
