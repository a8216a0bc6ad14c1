"""Exploration and profiling of the raw feed, before any cleaning.

These jobs read every raw row, repeats and outliers included, the way a
planner first looks at a new feed: mean duration by zone label and hour, the
features behind zone clustering, van-day volumes, null and duplicate
profiles, label dirt and promised-window consistency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.columns import (duration_minutes, expected_window_end,
                                          expected_window_start, round_half_even)
from parcelflow.operators.cleaning import standardize_labels
from parcelflow.operators.quality import distinct_count, duplicate_key_rows, duplicate_whole_rows, null_counts
from parcelflow.operators.quantiles import exact_quantiles
from parcelflow.operators.ranking import ordinal_codes
from parcelflow.operators.stats import group_features, grouped_mean
from parcelflow.plans.cleaning import DURATION_SQL, STRIPPED_LABEL_SQL
from parcelflow.sources.tables import DeliveryTables
from parcelflow import schemas


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeliveryTables(spark, data_dir).feed()


def _with_duration(df: DataFrame) -> DataFrame:
    return df.withColumn("duration_min", duration_minutes())


def routable_stops(raw: DataFrame) -> DataFrame:
    """Rows that can be placed on a van-day route: known distance, van and
    dispatch time; repeats count as separate stops."""
    return (raw.where(F.col("distance_km").isNotNull() & F.col("van_id").isNotNull()
                      & F.col("dispatch_time").isNotNull())
            .withColumn("date", F.to_date("dispatch_time")))


def van_day_stop_counts(raw: DataFrame) -> DataFrame:
    """Stops per (van, dispatch date)."""
    return routable_stops(raw).groupBy("van_id", "date").agg(F.count(F.lit(1)).alias("stops"))


# --- queries -------------------------------------------------------------


def avg_duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per raw zone label, 1 decimal, ascending (on-time proxy)."""
    raw = _with_duration(_feed(spark, data_dir))
    means = grouped_mean(raw, "zone_id", "duration_min", "_avg")
    return (means.select("zone_id", round_half_even("_avg", 1).alias("avg_duration_min"))
            .orderBy(F.col("avg_duration_min").asc_nulls_last(), "zone_id"))


def avg_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per dispatch hour of day, 1 decimal, in hour order."""
    raw = _with_duration(_feed(spark, data_dir))
    means = grouped_mean(raw, F.hour("dispatch_time").alias("dispatch_hour"), "duration_min", "_avg")
    return (means.select(F.col("dispatch_hour").cast("int"),
                         round_half_even("_avg", 1).alias("avg_duration_min"))
            .orderBy("dispatch_hour"))


def zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean duration and failed first-attempt rate per raw zone label."""
    raw = _with_duration(_feed(spark, data_dir))
    return group_features(raw, "zone_id")


def van_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery records per van and dispatch date."""
    return van_day_stop_counts(_feed(spark, data_dir))


def busiest_van_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The van-day with the most records (ties broken by van id, then date).

    ``orderBy(...).limit(1)`` runs as a per-task top-1 followed by a merge of
    one row per task.
    """
    counts = van_day_stop_counts(_feed(spark, data_dir))
    return counts.orderBy(F.col("stops").desc(), "van_id", "date").limit(1)


def zone_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal code per distinct raw label in code-point order; null is -1."""
    codes = ordinal_codes(_feed(spark, data_dir), "zone_id", "zone_code")
    return codes.select("zone_id", "zone_code")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count for each raw column that has any nulls."""
    return null_counts(_feed(spark, data_dir)).select(
        "column_name", F.col("null_count").cast("long"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first per delivery id, and exact whole-row copies."""
    raw = _feed(spark, data_dir)
    ids = duplicate_key_rows(raw, "delivery_id")
    rows = duplicate_whole_rows(raw)
    return ids.select("duplicate_ids", rows.select("duplicate_rows").scalar().alias("duplicate_rows"))


def distinct_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw labels and distinct labels after standardisation.

    Standardisation runs on the distinct raw labels only.
    """
    t = DeliveryTables(spark, data_dir)
    labels = t.feed().select("zone_id").distinct()
    mapped = standardize_labels(labels, t.aliases())
    raw_count = distinct_count(labels, "zone_id", "labels_raw")
    std_count = distinct_count(mapped, "zone_id", "labels_standardized")
    return raw_count.select("labels_raw",
                            std_count.select("labels_standardized").scalar().alias("labels_standardized"))


def approx_active_vans_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active vans per dispatch date (HyperLogLog++, 1%
    relative standard deviation) beside the exact record count."""
    raw = _feed(spark, data_dir)
    active = raw.where(F.col("van_id").isNotNull() & F.col("dispatch_time").isNotNull())
    return (active.groupBy(F.to_date("dispatch_time").alias("date"))
            .agg(F.approx_count_distinct("van_id", 0.01).cast("double").alias("active_vans_est"),
                 F.count(F.lit(1)).alias("records")))


def promised_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose stored promised window disagrees with the window rule,
    and early dispatches whose window ends before it starts."""
    raw = _feed(spark, data_dir).where(F.col("dispatch_time").isNotNull())
    exp_start, exp_end = expected_window_start(), expected_window_end()
    issues = F.array_compact(F.array(
        F.when(~F.col("promised_window_start").eqNullSafe(exp_start), F.lit("start_mismatch")),
        F.when(F.col("promised_window_end").isNotNull() & (F.col("promised_window_end") != exp_end),
               F.lit("end_mismatch")),
        F.when(exp_end < exp_start, F.lit("window_inverted"))))
    return raw.select("record_seq", "delivery_id", F.explode(issues).alias("issue"),
                      exp_start.alias("expected_start"), exp_end.alias("expected_end"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long records take to reach the platform after hand-over, per
    standardised zone: minutes from delivered_time to received_at, with exact
    median, 95th and 99th percentiles and the maximum. Sizes streaming
    watermarks."""
    t = DeliveryTables(spark, data_dir)
    raw = standardize_labels(t.feed(), t.aliases()).withColumn(
        "lag_min", duration_minutes("delivered_time", "received_at"))
    known = raw.where(F.col("lag_min").isNotNull())
    # Quantiles skip null keys, so records without a zone get a key of their own.
    known = known.withColumn("zone_key", F.coalesce(F.concat(F.lit("zone "), "zone_id"), F.lit("no zone")))
    q = exact_quantiles(known, ["zone_key"], "lag_min", {"p50_min": 0.5, "p95_min": 0.95, "p99_min": 0.99})
    extremes = known.groupBy("zone_key").agg(F.first("zone_id").alias("zone_id"), F.max("lag_min").alias("max_min"),
                                             F.count(F.lit(1)).alias("records"))
    return extremes.join(q.drop("n"), on="zone_key", how="left").select(
        "zone_id", "records", "p50_min", "p95_min", "p99_min", "max_min")


# --- equivalent SQL (DuckDB) ---------------------------------------------

ROUND1 = "round_even({x} * 10, 0) / 10"

AVG_DURATION_BY_ZONE_SQL = f"""
SELECT zone_id, {ROUND1.format(x=f"avg({DURATION_SQL})")} AS avg_duration_min
FROM delivery_records WHERE zone_id IS NOT NULL GROUP BY zone_id
ORDER BY avg_duration_min NULLS LAST, zone_id
"""

AVG_DURATION_BY_HOUR_SQL = f"""
SELECT CAST(hour(dispatch_time) AS INTEGER) AS dispatch_hour,
       {ROUND1.format(x=f"avg({DURATION_SQL})")} AS avg_duration_min
FROM delivery_records WHERE dispatch_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""

ZONE_FEATURES_SQL = f"""
SELECT zone_id, count(delivery_id) AS avg_daily_volume, avg({DURATION_SQL}) AS avg_duration,
       1 - avg(CAST(first_attempt_success AS DOUBLE)) AS failed_attempt_rate
FROM delivery_records WHERE zone_id IS NOT NULL GROUP BY zone_id
"""

VAN_DAY_COUNTS_SQL = """
SELECT van_id, CAST(dispatch_time AS DATE) AS date, count(*) AS stops
FROM delivery_records
WHERE distance_km IS NOT NULL AND van_id IS NOT NULL AND dispatch_time IS NOT NULL
GROUP BY 1, 2
"""

BUSIEST_VAN_DAY_SQL = f"""
SELECT * FROM ({VAN_DAY_COUNTS_SQL}) ORDER BY stops DESC, van_id, date LIMIT 1
"""

ZONE_CODES_SQL = """
WITH labels AS (SELECT DISTINCT zone_id FROM delivery_records)
SELECT zone_id, CAST(CASE WHEN zone_id IS NULL THEN -1
                          ELSE row_number() OVER (ORDER BY zone_id NULLS LAST) - 1 END AS INTEGER)
       AS zone_code
FROM labels
"""

NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM delivery_records" for c in schemas.RAW_NAMES) + ") WHERE null_count > 0"

DUPLICATE_COUNT_SQL = """
SELECT count(*) - count(DISTINCT delivery_id)
         - max(CASE WHEN delivery_id IS NULL THEN 1 ELSE 0 END) AS duplicate_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_records)) AS duplicate_rows
FROM delivery_records
"""

DISTINCT_ZONE_LABELS_SQL = f"""
WITH labels AS (SELECT DISTINCT zone_id, {STRIPPED_LABEL_SQL} AS stripped FROM delivery_records)
SELECT count(DISTINCT l.zone_id) AS labels_raw,
       count(DISTINCT coalesce(a.zone_id, l.stripped)) AS labels_standardized
FROM labels l LEFT JOIN zone_aliases a ON l.stripped = a.alias
"""

EXPECTED_WINDOW_SQL = """
date_trunc('day', dispatch_time) + INTERVAL 9 HOUR AS expected_start,
date_trunc('day', dispatch_time) + to_hours(CAST(hour(dispatch_time) + 2 AS INTEGER)) AS expected_end
"""

PROMISED_WINDOW_CHECK_SQL = f"""
WITH w AS (SELECT record_seq, delivery_id, promised_window_start, promised_window_end,
                  {EXPECTED_WINDOW_SQL}
           FROM delivery_records WHERE dispatch_time IS NOT NULL)
SELECT record_seq, delivery_id, 'start_mismatch' AS issue, expected_start, expected_end
FROM w WHERE promised_window_start IS DISTINCT FROM expected_start
UNION ALL
SELECT record_seq, delivery_id, 'end_mismatch', expected_start, expected_end
FROM w WHERE promised_window_end IS NOT NULL AND promised_window_end <> expected_end
UNION ALL
SELECT record_seq, delivery_id, 'window_inverted', expected_start, expected_end
FROM w WHERE expected_end < expected_start
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH lab AS (
  SELECT {STRIPPED_LABEL_SQL} AS stripped,
         (epoch_us(received_at) - epoch_us(delivered_time))::DOUBLE / 1000000.0 / 60.0 AS lag_min
  FROM delivery_records WHERE delivered_time IS NOT NULL AND received_at IS NOT NULL),
z AS (SELECT coalesce(a.zone_id, l.stripped) AS zone_id, l.lag_min
      FROM lab l LEFT JOIN zone_aliases a ON l.stripped = a.alias)
SELECT zone_id, count(*) AS records,
       quantile_cont(lag_min, 0.5) AS p50_min,
       quantile_cont(lag_min, 0.95) AS p95_min,
       quantile_cont(lag_min, 0.99) AS p99_min,
       max(lag_min) AS max_min
FROM z GROUP BY zone_id
"""
