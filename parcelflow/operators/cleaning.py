"""Cleaning stages for the raw delivery feed.

Each stage is a DataFrame -> DataFrame function with its column names as
arguments, so the same stage works on any feed with the same meaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.columns import duration_minutes, hour_bucket, strip_white_space
from parcelflow.operators.joins import broadcast_if_small
from parcelflow.operators.quantiles import approx_quantiles, exact_quantiles, fence_columns, median_of
from parcelflow.session import saved

UNKNOWN_OUTCOME = "UNKNOWN"


def ordered_slices(df: DataFrame, key: str, ts: str, tie: str, name: str = "_slice") -> DataFrame:
    """Save ``df`` cut into slices of similar size that follow each other in the
    order of ``key``, ``ts`` (nulls last) and ``tie``; ``name`` numbers them.

    A key with many rows, even at one time or without times, spans many slices.
    The copy is saved because the cuts are sampled anew whenever they are made.
    """
    return saved(df.repartitionByRange(key, F.col(ts).isNull(), ts, tie).withColumn(name, F.spark_partition_id()))


def forward_fill(df: DataFrame, key: str, ts: str, tie: str, value: str,
                 default: str = UNKNOWN_OUTCOME) -> DataFrame:
    """Fill nulls in ``value`` from the latest earlier non-null row of the same key.

    Rows are ordered by ``ts`` (nulls last) then ``tie``. Leading nulls and
    every row with a null key get ``default``; the fill never crosses keys.

    Rows that are equal in ``key``, ``ts`` and ``tie`` count as copies.

    Only these columns and ``value`` are sorted. Each slice of a key's rows is filled
    on its own; a small table, with one row per key and slice, carries the last known
    value into the slices after it. The values found then join the rows that lack one;
    all other rows are passed on without a shuffle.
    """
    slices = ordered_slices(df.where(F.col(key).isNotNull()).select(key, ts, tie, value), key, ts, tie)
    within = (Window.partitionBy(key, "_slice").orderBy(F.col(ts).asc_nulls_last(), F.col(tie).asc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    place = F.struct(F.col(ts).isNull(), F.col(ts), F.col(tie))
    ends = slices.groupBy(key, "_slice").agg(F.max_by(value, F.when(F.col(value).isNotNull(), place)).alias("_end"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(before)).drop("_end")
    missing = slices.withColumn("_filled", F.last(value, ignorenulls=True).over(within)).where(F.col(value).isNull())
    found = missing.join(carried, [key, "_slice"]).groupBy(F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.col(tie).alias("_tie")).agg(
        F.max(F.coalesce("_filled", "_carried")).alias("_found"))
    same = (F.col(key) == F.col("_key")) & (F.col(tie) == F.col("_tie")) & F.col(ts).eqNullSafe(F.col("_ts"))
    lacking = F.col(key).isNotNull() & F.col(value).isNull()
    filled = df.where(lacking).join(found, same, "left").withColumn(value, F.coalesce("_found", F.lit(default)))
    others = df.where(~lacking).withColumn(value, F.when(F.col(key).isNotNull(), F.col(value)).otherwise(F.lit(default)))
    return others.select(df.columns).union(filled.select(df.columns))


def fill_with_median(df: DataFrame, value: str, source: DataFrame | None = None) -> DataFrame:
    """Replace nulls in ``value`` by the exact median of its non-null values
    (taken over ``source`` when given, e.g. the raw table of an earlier stage).

    The median is computed once as a scalar subquery and inlined, so no join
    or broadcast of the fact table is involved.
    """
    median = median_of(source if source is not None else df, value, "_median")
    return df.withColumn(value, F.coalesce(F.col(value), median.scalar()))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.dropna(subset=list(columns))


def keep_latest(df: DataFrame, key: str | Sequence[str] = "delivery_id", ts: str = "delivered_time",
                tie: str = "record_seq") -> DataFrame:
    """Keep one row per ``key``: the greatest ``ts`` (a null ``ts`` counts as
    the latest), ties to the greatest ``tie``.

    ``row_number() == 1`` lets Spark prune each key to one row per task
    before the shuffle (WindowGroupLimit), and keys are small groups.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc_nulls_first(), F.col(tie).desc())
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def with_duration_and_bucket(df: DataFrame, start: str = "dispatch_time",
                             end: str = "delivered_time") -> DataFrame:
    """Add ``duration_min`` (fractional minutes) and ``dispatch_hour_bucket``."""
    return df.withColumns({
        "duration_min": duration_minutes(start, end),
        "dispatch_hour_bucket": hour_bucket(start),
    })


def group_fences(df: DataFrame, keys: Sequence[str], value: str, exact: bool = True,
                 include_empty: bool = True) -> DataFrame:
    """Quartiles and 1.5 IQR fences of ``value`` per group of non-null keys.

    With ``include_empty`` a group whose values are all null is still listed,
    with n = 0 and null quartiles.
    """
    keys = list(keys)
    quant = exact_quantiles if exact else approx_quantiles
    q = quant(df, keys, value, {"q1": 0.25, "q3": 0.75}).withColumns(fence_columns())
    if not include_empty:
        q = q.where("n > 0")
    elif exact:
        groups = df.dropna(subset=keys).select(*keys).distinct()
        q = (groups.join(q, on=keys, how="left")
             .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
    return q.select(*keys, "n", "q1", "q3", "lower_fence", "upper_fence")


def flag_outliers(df: DataFrame, keys: Sequence[str] = ("zone_id", "dispatch_hour_bucket"),
                  value: str = "duration_min", flag: str = "is_outlier") -> DataFrame:
    """Flag values outside their group's inclusive 1.5 IQR fences; keep all rows.

    A null value or a null group key is flagged. The fence table has one row per
    group and is saved, so that it can be sent to the rows of ``df`` after its
    size is checked, and these needn't be shuffled on a few group keys.
    """
    keys = list(keys)
    fences = broadcast_if_small(saved(group_fences(df, keys, value, include_empty=False).select(*keys, "lower_fence", "upper_fence")))
    joined = df.join(fences, on=keys, how="left")
    inside = F.col(value).between(F.col("lower_fence"), F.col("upper_fence"))
    return joined.withColumn(flag, ~F.coalesce(inside, F.lit(False))).drop(
        "lower_fence", "upper_fence").select(*df.columns, flag)


def standardize_labels(df: DataFrame, aliases: DataFrame, label: str = "zone_id",
                       alias_col: str = "alias", target_col: str = "zone_id") -> DataFrame:
    """Trim Unicode white space from the label ends, then replace labels equal
    to a known alias (whole value, case-sensitive) by its canonical name."""
    mapping = broadcast_if_small(aliases.select(
        F.col(alias_col).alias("_alias"), F.col(target_col).alias("_canonical")))
    stripped = df.withColumn(label, strip_white_space(label))
    joined = stripped.join(mapping, stripped[label] == mapping["_alias"], "left")
    return joined.withColumn(label, F.coalesce(F.col("_canonical"), F.col(label))).select(*df.columns)
