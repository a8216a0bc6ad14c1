"""Data-quality profiles: null counts, duplicates and distinct labels.

Each profile is one aggregate pass (partial aggregation on every task, a
tiny final merge) followed by an unpivot into a long table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_count) for every column holding at least one null.

    Empty or white-space strings are values, not nulls.
    """
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], columns, "column_name", "null_count")
    return long.where(F.col("null_count") > 0)


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One row, ``duplicate_ids``: rows beyond the first per key value, a null
    key forming one group of its own (so ``count - count_distinct`` is not
    enough when a key is null)."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.col(key))
         - F.max(F.when(F.col(key).isNull(), 1).otherwise(0)).cast("long"))
        .cast("long").alias("duplicate_ids"))


def duplicate_whole_rows(df: DataFrame) -> DataFrame:
    """One row, ``duplicate_rows``: rows minus distinct whole rows (nulls equal)."""
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_d"))
    return df.agg(F.count(F.lit(1)).alias("_n")).select(
        (F.col("_n") - distinct_rows.select("_d").scalar()).cast("long").alias("duplicate_rows"))


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: distinct non-null values of ``column`` compared exactly."""
    return df.agg(F.count_distinct(F.col(column)).cast("long").alias(name))


def _stage_profile(df: DataFrame, stage: str, counts: list, rows: list[tuple[str, str, str]]) -> DataFrame:
    """One aggregate pass over ``df``: the named counts plus a null count per
    column, unpivoted to (stage, metric, column_name, value); columns without
    nulls are left out."""
    columns = df.columns
    wide = df.agg(*counts, *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns])
    entries = [F.struct(F.lit(metric).alias("metric"), F.lit(column).alias("column_name"),
                        F.col(src).cast("long").alias("value")) for metric, column, src in rows]
    entries += [F.struct(F.lit("nulls").alias("metric"), F.lit(c).alias("column_name"),
                         F.col(f"_null_{c}").cast("long").alias("value")) for c in columns]
    long = wide.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return long.where((F.col("metric") != "nulls") | (F.col("value") > 0)).select(
        F.lit(stage).alias("stage"), "metric", "column_name", "value")


def quality_report(raw: DataFrame | None, cleaned: DataFrame | None,
                   key: str = "delivery_id", label: str = "zone_id",
                   flag: str = "is_outlier") -> DataFrame:
    """Long (stage, metric, column_name, value) table.

    'before' over ``raw``: rows, nulls per column, duplicate ids (a null id
    is one group of its own), distinct labels. 'after' over ``cleaned``:
    rows, outliers, nulls per column. Distinct ids and labels are counted apart,
    each from its own column, so that rows aren't multiplied for them.
    Either side may be None to report only the other stage.
    """
    parts = []
    if raw is not None:
        ids = raw.select(key).distinct().agg(F.count("*")).scalar()
        labels = raw.select(label).distinct().agg(F.count(label)).scalar()
        counts = [F.count("*").alias("_rows"), (F.count("*") - ids).alias("_dups"), F.max(labels).alias("_labels")]
        parts.append(_stage_profile(raw, "before", counts, [
            ("rows", "*", "_rows"), ("duplicate_ids", key, "_dups"),
            ("distinct_labels", label, "_labels")]))
    if cleaned is not None:
        counts = [F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(flag)).alias("_outliers")]
        parts.append(_stage_profile(cleaned, "after", counts, [
            ("rows", "*", "_rows"), ("outliers", flag, "_outliers")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
