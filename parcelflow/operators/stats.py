"""Aggregates: KPIs, grouped means, describe, correlations, rolling means.

All are single-pass aggregates that Spark computes partially on every task
and merges in a small final step, so skewed groups cost no extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.functions.columns import as_double
from parcelflow.operators.quantiles import exact_quantiles


def kpi_columns(delivered: str = "delivered_time", promised_end: str = "promised_window_end",
                cost: str = "transport_cost", duration: str = "duration_min",
                first_attempt: str = "first_attempt_success") -> list[Column]:
    """The four headline KPIs plus the delivery count, as aggregate columns.

    on_time_rate is over rows where both the delivery time and the promised
    end are known (the window start is ignored); every mean skips nulls and
    is null over no rows.
    """
    on_time = F.when(F.col(delivered).isNotNull() & F.col(promised_end).isNotNull(),
                     as_double(F.col(delivered) <= F.col(promised_end)))
    return [
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(on_time).alias("on_time_rate"),
        F.avg(F.col(cost)).alias("cost_per_delivery"),
        F.avg(F.col(duration)).alias("avg_delivery_time_min"),
        F.avg(as_double(first_attempt)).alias("first_attempt_rate"),
    ]


def delivery_kpis(df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """KPIs overall (one row) or per group; null keys form their own group."""
    by = list(by)
    return df.groupBy(*by).agg(*kpi_columns()) if by else df.agg(*kpi_columns())


def grouped_mean(df: DataFrame, key: Column | str, value: Column | str, name: str) -> DataFrame:
    """Mean of ``value`` per non-null ``key`` (null keys are left out)."""
    key_col = F.col(key) if isinstance(key, str) else key
    val = F.col(value) if isinstance(value, str) else value
    return df.where(key_col.isNotNull()).groupBy(key_col).agg(F.avg(val).alias(name))


def group_features(df: DataFrame, key: str, id_col: str = "delivery_id",
                   duration: str = "duration_min", first_attempt: str = "first_attempt_success",
                   volume_name: str = "avg_daily_volume") -> DataFrame:
    """Volume (rows with a non-null id; a total, not a daily average), mean
    duration and failed first-attempt rate per non-null key."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.col(id_col)).alias(volume_name),
        F.avg(F.col(duration)).alias("avg_duration"),
        (F.lit(1.0) - F.avg(as_double(first_attempt))).alias("failed_attempt_rate")))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column.

    Moments come from one aggregate; the quartiles from the distributed exact
    quantile operator over the columns unpivoted into (variable, value).
    """
    columns = list(columns)
    moments = df.agg(*[F.struct(
        F.count(F.col(c)).cast("double").alias("count"),
        F.avg(F.col(c).cast("double")).alias("mean"),
        F.stddev_samp(F.col(c).cast("double")).alias("std"),
        F.min(F.col(c)).cast("double").alias("min"),
        F.max(F.col(c)).cast("double").alias("max")).alias(c) for c in columns])
    moments = moments.unpivot([], columns, "variable", "_m").select("variable", "_m.*")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("_kv")).select("_kv.*")
    quart = exact_quantiles(long, ["variable"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    joined = moments.join(quart.drop("n"), on="variable", how="left")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("variable"))
    return joined.select("variable", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
                         order.alias("_order"))


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``columns`` (diagonal
    included), each over the rows where both values are non-null.

    Null (not an error) when a variable is constant over those rows or fewer
    than two rows exist. One aggregate computes all pairs.
    """
    columns = list(columns)
    aggs, pairs = [], []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
            sxy, sxx, syy = F.regr_sxy(yc, xc), F.regr_sxx(yc, xc), F.regr_syy(yc, xc)
            if x == y:
                corr = F.when(sxx > 0, F.lit(1.0))
            else:
                corr = F.when((sxx > 0) & (syy > 0), F.least(F.lit(1.0), F.greatest(
                    F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
            name = f"{x}__{y}"
            aggs.append(corr.alias(name))
            pairs.append((x, y, name))
    wide = df.agg(*aggs)
    entries = []
    for x, y, name in pairs:
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(name).alias("corr")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), F.col(name).alias("corr")))
    return wide.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def trailing_mean(df: DataFrame, order: str, value: str, rows: int, name: str) -> DataFrame:
    """Unweighted mean of ``value`` over the current and ``rows - 1`` earlier
    rows in ``order``; null until the frame is full or if it holds a null.

    Use on small aggregates only (one row per date): the window has no
    partition key.
    """
    w = Window.orderBy(order).rowsBetween(-(rows - 1), 0)
    full = (F.count(F.lit(1)).over(w) == rows) & (F.count(F.col(value)).over(w) == rows)
    return df.withColumn(name, F.when(full, F.avg(F.col(value)).over(w)))


def plane_fit(df: DataFrame, key: str, target: str, x: str, y: str) -> DataFrame:
    """(key, n, constant, per_x, per_y, r2): the least-squares plane
    ``target`` = constant + per_x * x + per_y * y of each group.

    One pass collects variances and covariances, so groups of any size cost the
    same. All four are null if more than one plane fits best: with fewer than
    three rows, or if ``x`` and ``y`` are constant or lie on a line. ``r2`` alone
    is null if ``target`` is constant. Rows with a null value are left out of the fit.
    """
    full = df.withColumns({f"_{c}": F.when(F.col(target).isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull(), F.col(c).cast("double"))
                           for c in (target, x, y)})
    t, a, b = (F.col(f"_{c}") for c in (target, x, y))
    sums = full.groupBy(key).agg(
        F.count("*").alias("n"), F.count(t).alias("known"), F.avg(t).alias("t"), F.avg(a).alias("a"), F.avg(b).alias("b"),
        F.var_pop(t).alias("tt"), F.var_pop(a).alias("aa"), F.var_pop(b).alias("bb"),
        F.covar_pop(a, b).alias("ab"), F.covar_pop(a, t).alias("at"), F.covar_pop(b, t).alias("bt"))
    spread = F.col("aa") * F.col("bb") - F.col("ab") * F.col("ab")
    # Rounding leaves a trace of spread where x and y lie on a line.
    spread = F.when((F.col("known") >= 3) & (spread > 1e-12 * F.col("aa") * F.col("bb")), spread)
    slopes = sums.withColumns({"per_x": (F.col("at") * F.col("bb") - F.col("bt") * F.col("ab")) / spread,
                               "per_y": (F.col("bt") * F.col("aa") - F.col("at") * F.col("ab")) / spread})
    share = (F.col("per_x") * F.col("at") + F.col("per_y") * F.col("bt")) / F.when(F.col("tt") > 0, F.col("tt"))
    return slopes.select(
        key, "n", (F.col("t") - F.col("per_x") * F.col("a") - F.col("per_y") * F.col("b")).alias("constant"), "per_x", "per_y",
        F.when(share.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), share))).alias("r2"))
