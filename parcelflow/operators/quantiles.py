"""Exact and approximate quantiles per group, safe for hot groups.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
into one buffer in one task. When one group holds a large share of a 100 TB
table that task cannot cope, so the exact operator here narrows the search down
before it sorts anything:

1. count each distinct (group, value) pair (map-side combined);
2. add these counts up in bins of similar values. A group has a few thousand
   bins at most, whose running sum tells which of them hold the wanted ranks;
3. sort only the values of those bins, and interpolate between the two middle
   values, as NumPy's "linear" method does.

Both steps read the counts of the first, which are shuffled once.

The approximate operator counts values in bins of fixed relative width, so a
group of any size comes down to a bounded number of counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Values of one bin differ by less than this share.
BIN_WIDTH = 0.005


def _lerp(low: Column, high: Column, frac: Column) -> Column:
    """Linear interpolation in the form NumPy uses: from the lower value for
    fractions below one half, from the upper value otherwise."""
    diff = high - low
    return F.when(frac >= F.lit(0.5), high - diff * (F.lit(1.0) - frac)).otherwise(low + diff * frac)


def _bin_of(value: str, width: float = BIN_WIDTH) -> Column:
    """Number of the bin that holds a value. Greater values, of which NaN is the
    greatest, never have a smaller number."""
    size = F.floor(F.least(F.log(F.abs(value)), F.lit(710.0)) / math.log1p(width)) + 1_000_000
    number = F.when(F.isnan(value), 2_000_000).when(F.col(value) == 0, 0).otherwise(F.signum(value) * size)
    # Never null, so that Spark adds no filter on it and reads the counts only once.
    return F.coalesce(number.cast("long"), F.lit(0).cast("long"))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group.

    Returns one row per group having at least one non-null value, with the
    key columns, ``n`` (non-null values) and one column per entry of
    ``probs`` (name -> probability). Rows with a null key are ignored.
    """
    keys = list(keys)
    for p in probs.values():
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} outside [0, 1]")
    values = df.select(*keys, F.col(value).cast("double").alias("_v"))
    for column in values.columns:  # not dropna(), which drops NaN too
        values = values.where(F.col(column).isNotNull())
    counts = values.groupBy(*keys, _bin_of("_v").alias("_bin"), "_v").agg(F.count("*").alias("_c"))

    def covers(rank: Column) -> Column:
        return (F.col("_gb") <= rank) & (rank < F.col("_gb") + F.col("_c"))

    def begin(within: WindowSpec) -> Column:
        return F.coalesce(F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    targets = {}
    any_cover = F.lit(False)
    for name, p in probs.items():
        pos = (F.col("_n") - F.lit(1)).cast("double") * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        targets[name] = (pos, lo, hi)
        any_cover = any_cover | covers(lo) | covers(hi)

    group = Window.partitionBy(*keys)
    bins = counts.groupBy(*keys, "_bin").agg(F.sum("_c").alias("_c")).withColumns(
        {"_n": F.sum("_c").over(group), "_gb": begin(group.orderBy("_bin"))})
    wanted = bins.where(any_cover).select(*keys, "_bin", "_n", F.col("_gb").alias("_before"))
    ranked = counts.join(wanted, [*keys, "_bin"]).withColumn(
        "_gb", F.col("_before") + begin(Window.partitionBy(*keys, "_bin").orderBy("_v")))

    aggs = [F.max("_n").alias("n")]
    for name, (pos, lo, hi) in targets.items():
        aggs.append(F.max(F.when(covers(lo), F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(covers(hi), F.col("_v"))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"_{name}_frac"))
    picked = ranked.where(any_cover)
    grouped = picked.groupBy(*keys).agg(*aggs) if keys else picked.agg(*aggs)
    return grouped.where("n > 0").select(
        *keys, "n",
        *[_lerp(F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")).alias(name)
          for name in probs])


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probs: Mapping[str, float], width: float = BIN_WIDTH) -> DataFrame:
    """Quantiles per group, each value being off by less than a share of ``width``.

    Values with the same sign and nearly the same magnitude count as their
    mean. The binned counts are combined before the shuffle, and interpolation
    is that of :func:`exact_quantiles`. ``n``, the number of non-null values, is
    exact; a group without any is listed with null quantiles. Rows with a null
    key are ignored.
    """
    keys = list(keys)
    known = (df.dropna(subset=keys) if keys else df).select(*keys, F.col(value).cast("double").alias("_v"))
    bins = known.groupBy(*keys, F.signum("_v").alias("_sign"), F.floor(F.log(F.abs("_v")) / math.log1p(width)).alias("_bin")).agg(
        F.count("_v").alias("_c"), F.avg("_v").alias("_mean"))
    found = bins.groupBy(*keys).agg(F.sum("_c").alias("n"), F.percentile("_mean", list(probs.values()), F.col("_c")).alias("_q"))
    return found.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def median_of(df: DataFrame, value: str, name: str = "median") -> DataFrame:
    """One-row table holding the exact median of a column (null if no values).

    A grouping-free aggregate always returns exactly one row, so the result
    can be used as a scalar subquery (``.scalar()``) without any join.
    """
    q = exact_quantiles(df, [], value, {name: 0.5})
    return q.agg(F.max(name).alias(name))


def fence_columns(q1: str = "q1", q3: str = "q3", k: float = 1.5) -> dict[str, Column]:
    """Tukey fences from two quartile columns."""
    iqr = F.col(q3) - F.col(q1)
    return {"lower_fence": F.col(q1) - F.lit(k) * iqr,
            "upper_fence": F.col(q3) + F.lit(k) * iqr}
