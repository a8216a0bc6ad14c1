"""The cleaning job: raw scan feed -> one clean row per delivery.

Stage order matters and is kept: (1) outcomes forward-filled per van,
(2) missing weights set to the median of all raw weights, (3) rows without a
promised window end dropped, (4) one row per delivery id kept (latest
delivered time), (5) durations, hour buckets and IQR outlier flags per raw
zone label and bucket, (6) zone labels trimmed and aliases replaced. The
fill and the median therefore see repeats and rows dropped later, and
misspelt labels get their own outlier groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.functions.columns import EDGE_WHITE_SPACE_PATTERN
from parcelflow.operators import cleaning as ops
from parcelflow.operators.quality import quality_report
from parcelflow.session import saved, work_path
from parcelflow.sources.csv_io import read_csv_declared, write_csv
from parcelflow.sources.tables import DeliveryTables, read_declared


@dataclass
class CleaningRun:
    """The stages of one cleaning run over a raw feed."""

    raw: DataFrame
    flagged: DataFrame   # after stage 5: one row per id, raw labels, flags
    cleaned: DataFrame   # after stage 6: the 19-column cleaned table

    def audit(self) -> DataFrame:
        """What each stage removed, flagged or changed, as (metric, value).

        Rows to drop and repeats are counted per delivery in the raw feed, from two
        of its columns, and the other metrics in the tables that the run saved, so
        no stage runs again. A row lost on the way therefore shows as rows in that
        no other metric accounts for.
        """
        ids = self.raw.groupBy("delivery_id").agg(
            F.count("*").alias("rows"), F.count("promised_window_end").alias("kept"))
        raw_counts = ids.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(metric) for metric, n in {
            "rows_in": F.col("rows"),
            "dropped_missing_promise": F.col("rows") - F.col("kept"),
            "duplicates_removed": F.greatest(F.col("kept") - 1, F.lit(0))}.items()])
        before = self.flagged.agg(F.count_distinct("zone_id").alias("labels_before"))
        after = self.cleaned.agg(
            F.count(F.lit(1)).alias("rows_out"),
            F.count_if(F.col("is_outlier")).alias("outliers_flagged"),
            F.count_distinct("zone_id").alias("labels_after"))
        out = after.select(F.struct(*after.columns).alias("_a")).scalar()
        wide = raw_counts.select(
            "rows_in", "dropped_missing_promise", "duplicates_removed",
            out["outliers_flagged"].alias("outliers_flagged"),
            before.select("labels_before").scalar().alias("labels_before"),
            out["labels_after"].alias("labels_after"),
            out["rows_out"].alias("rows_out"))
        metrics = ["rows_in", "dropped_missing_promise", "duplicates_removed",
                   "outliers_flagged", "labels_before", "labels_after", "rows_out"]
        return wide.select(*[F.col(m).cast("long").alias(m) for m in metrics]).unpivot(
            [], metrics, "metric", "value")

    def quality(self) -> DataFrame:
        """Quality report of the raw feed ('before') and cleaned table ('after')."""
        return quality_report(self.raw, self.cleaned)


def run_cleaning(raw: DataFrame, aliases: DataFrame, standardize_first: bool = False) -> CleaningRun:
    """Build the cleaning stages over ``raw``.

    The deduplicated rows are checkpointed to the shared checkpoint folder:
    the outlier fences and the flag join both read them, and the cut lineage
    keeps a lost executor from replaying the whole fill and dedupe.
    """
    base = ops.standardize_labels(raw, aliases) if standardize_first else raw
    filled = ops.forward_fill(base, "van_id", "dispatch_time", "record_seq", "delivery_outcome")
    filled = ops.fill_with_median(filled, "package_weight_kg", source=raw)
    kept = ops.drop_missing(filled, ["promised_window_end"])
    deduped = saved(ops.with_duration_and_bucket(ops.keep_latest(kept)))
    flagged = ops.flag_outliers(deduped)
    cleaned = ops.standardize_labels(flagged, aliases).select(schemas.CLEANED_NAMES)
    return CleaningRun(raw=raw, flagged=flagged, cleaned=cleaned)


def run_cleaning_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """The cleaning job as deployed: read the feed with its declared schema,
    write the 'before' quality report, the cleaned table, the 'after' report
    (from the saved table) and the per-stage audit under ``out_dir``, each
    replacing earlier output. Returns the paths written."""
    paths = {"cleaned": f"{out_dir}/cleaned", "quality": f"{out_dir}/quality_report",
             "audit": f"{out_dir}/audit"}
    run = cleaning_run(spark, data_dir)
    quality_report(run.raw, None).write.mode("overwrite").parquet(paths["quality"] + "/stage=before")
    run.cleaned.write.mode("overwrite").parquet(paths["cleaned"])
    saved_table = read_declared(spark, paths["cleaned"], schemas.CLEANED_SCHEMA)
    quality_report(None, saved_table).write.mode("overwrite").parquet(paths["quality"] + "/stage=after")
    CleaningRun(raw=run.raw, flagged=run.flagged, cleaned=saved_table).audit() \
        .write.mode("overwrite").parquet(paths["audit"])
    return paths


def _tables(spark: SparkSession, data_dir: str) -> DeliveryTables:
    return DeliveryTables(spark, data_dir)


def cleaning_run(spark: SparkSession, data_dir: str) -> CleaningRun:
    t = _tables(spark, data_dir)
    return run_cleaning(t.feed(), t.aliases())


def cleaned_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table built in-plan (no write), for downstream jobs."""
    return cleaning_run(spark, data_dir).cleaned


def latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the cleaned table for jobs that read neither outcomes, nor
    weights, nor outlier flags: nothing is imputed, flagged or saved, and the
    scan reads only the columns that the job uses."""
    t = _tables(spark, data_dir)
    latest = ops.keep_latest(ops.drop_missing(t.feed(), ["promised_window_end"]))
    return ops.standardize_labels(ops.with_duration_and_bucket(latest), t.aliases())


# --- queries -------------------------------------------------------------


def load_delivery_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed exactly as landed, read with the declared 16-column schema;
    a missing input location raises instead of returning an empty table."""
    return _tables(spark, data_dir).feed()


def forward_fill_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing outcomes filled from the van's latest earlier known outcome."""
    raw = _tables(spark, data_dir).feed()
    filled = ops.forward_fill(raw, "van_id", "dispatch_time", "record_seq", "delivery_outcome")
    return filled.select("record_seq", "delivery_id", "van_id", "delivery_outcome")


def fill_median_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing parcel weights replaced by the exact median of all raw weights."""
    raw = _tables(spark, data_dir).feed()
    return ops.fill_with_median(raw, "package_weight_kg").select(
        "record_seq", "delivery_id", "package_weight_kg")


def handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes and weights imputed, then rows without a promised end dropped."""
    raw = _tables(spark, data_dir).feed()
    filled = ops.forward_fill(raw, "van_id", "dispatch_time", "record_seq", "delivery_outcome")
    filled = ops.fill_with_median(filled, "package_weight_kg", source=raw)
    return ops.drop_missing(filled, ["promised_window_end"]).select(schemas.RAW_NAMES)


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per delivery id: the latest delivered time (null = latest)."""
    return ops.keep_latest(_tables(spark, data_dir).feed()).select(schemas.RAW_NAMES)


def _deduped_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _tables(spark, data_dir).feed()
    return saved(ops.with_duration_and_bucket(ops.keep_latest(raw)))


def attach_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duration quartiles and fences per (raw zone label, hour bucket)."""
    deduped = _deduped_with_duration(spark, data_dir)
    return ops.group_fences(deduped, ["zone_id", "dispatch_hour_bucket"], "duration_min")


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based duration quartiles and fences for very large groups."""
    raw = _tables(spark, data_dir).feed()
    deduped = ops.with_duration_and_bucket(ops.keep_latest(raw))
    return ops.group_fences(deduped, ["zone_id", "dispatch_hour_bucket"], "duration_min",
                            exact=False)


def flag_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated row with its duration and IQR outlier flag."""
    flagged = ops.flag_outliers(_deduped_with_duration(spark, data_dir))
    return flagged.select("delivery_id", "zone_id", "dispatch_hour_bucket", "duration_min", "is_outlier")


def standardize_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw label, its standardised form and how many rows carry it.

    The mapping runs on the distinct labels only, so the regular expression
    and the alias join touch a few rows instead of the whole feed.
    """
    t = _tables(spark, data_dir)
    labels = (t.feed().groupBy("zone_id").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("raw_label", F.col("zone_id")))
    mapped = ops.standardize_labels(labels, t.aliases())
    return mapped.select("raw_label", "zone_id", "rows")


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole cleaning job into a fresh folder under the shared
    checkpoint folder and return the cleaned table as written, read back
    with its declared schema."""
    paths = run_cleaning_job(spark, data_dir, work_path(spark, "clean_deliveries"))
    return read_declared(spark, paths["cleaned"], schemas.CLEANED_SCHEMA)


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows, nulls, duplicate ids and labels before cleaning, and of
    rows, outliers and nulls after, as one long (stage, metric, column) table."""
    return cleaning_run(spark, data_dir).quality()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, dropped, deduplicated, flagged and out, plus label counts."""
    return cleaning_run(spark, data_dir).audit()


def cleaned_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as a headed CSV folder, compressed, and read it back."""
    cleaned = cleaned_deliveries(spark, data_dir)
    path = work_path(spark, "cleaned_csv")
    write_csv(cleaned, path, compression="gzip")
    return read_csv_declared(spark, path, schemas.CLEANED_SCHEMA)


# --- equivalent SQL (DuckDB, over views named after the tables) ------------

DURATION_SQL = "(epoch_us(delivered_time) - epoch_us(dispatch_time))::DOUBLE / 1000000.0 / 60.0"

FORWARD_FILLED_OUTCOME_SQL = """
CASE WHEN van_id IS NULL THEN 'UNKNOWN'
     ELSE coalesce(last_value(delivery_outcome IGNORE NULLS) OVER (
          PARTITION BY van_id ORDER BY dispatch_time ASC NULLS LAST, record_seq ASC
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'UNKNOWN') END
"""

MEDIAN_FILLED_WEIGHT_SQL = """
coalesce(package_weight_kg,
         (SELECT quantile_cont(package_weight_kg, 0.5) FROM delivery_records))
"""

RAW_COLUMN_LIST = ", ".join(schemas.RAW_NAMES)

LATEST_PER_DELIVERY_SQL = f"""
SELECT {RAW_COLUMN_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id
           ORDER BY delivered_time DESC NULLS FIRST, record_seq DESC) AS _rn
  FROM delivery_records) WHERE _rn = 1
"""

FORWARD_FILL_OUTCOME_SQL = f"""
SELECT record_seq, delivery_id, van_id, {FORWARD_FILLED_OUTCOME_SQL} AS delivery_outcome
FROM delivery_records
"""

FILL_MEDIAN_WEIGHT_SQL = f"""
SELECT record_seq, delivery_id, {MEDIAN_FILLED_WEIGHT_SQL} AS package_weight_kg
FROM delivery_records
"""

HANDLED_MISSING_CTE = f"""
handled AS (
  SELECT * REPLACE ({FORWARD_FILLED_OUTCOME_SQL} AS delivery_outcome,
                    {MEDIAN_FILLED_WEIGHT_SQL} AS package_weight_kg)
  FROM delivery_records
  QUALIFY promised_window_end IS NOT NULL)
"""

HANDLE_MISSING_SQL = f"WITH {HANDLED_MISSING_CTE} SELECT {RAW_COLUMN_LIST} FROM handled"

DEDUPED_TIMED_CTE = f"""
deduped AS ({LATEST_PER_DELIVERY_SQL}),
timed AS (
  SELECT *, {DURATION_SQL} AS duration_min,
         CAST(hour(dispatch_time) // 4 AS INTEGER) AS dispatch_hour_bucket
  FROM deduped),
quartiles AS (
  SELECT zone_id, dispatch_hour_bucket, count(duration_min) AS n,
         quantile_cont(duration_min, 0.25) AS q1, quantile_cont(duration_min, 0.75) AS q3
  FROM timed WHERE zone_id IS NOT NULL AND dispatch_hour_bucket IS NOT NULL
  GROUP BY zone_id, dispatch_hour_bucket)
"""

DEDUPE_KEEP_LAST_SQL = LATEST_PER_DELIVERY_SQL

ATTACH_GROUP_QUANTILES_SQL = f"""
WITH {DEDUPED_TIMED_CTE}
SELECT zone_id, dispatch_hour_bucket, n, q1, q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM quartiles
"""

FLAG_OUTLIERS_IQR_SQL = f"""
WITH {DEDUPED_TIMED_CTE}
SELECT t.delivery_id, t.zone_id, t.dispatch_hour_bucket, t.duration_min,
       NOT coalesce(t.duration_min BETWEEN q.q1 - 1.5 * (q.q3 - q.q1)
                                       AND q.q3 + 1.5 * (q.q3 - q.q1), false) AS is_outlier
FROM timed t LEFT JOIN quartiles q
  ON t.zone_id = q.zone_id AND t.dispatch_hour_bucket = q.dispatch_hour_bucket
"""

STRIPPED_LABEL_SQL = f"regexp_replace(zone_id, '{EDGE_WHITE_SPACE_PATTERN}', '', 'g')"

STANDARDIZE_ZONE_LABELS_SQL = f"""
WITH labels AS (SELECT zone_id AS raw_label, {STRIPPED_LABEL_SQL} AS stripped,
                       count(*) AS rows
                FROM delivery_records GROUP BY zone_id)
SELECT l.raw_label, coalesce(a.zone_id, l.stripped) AS zone_id, l.rows
FROM labels l LEFT JOIN zone_aliases a ON l.stripped = a.alias
"""

CLEANED_COLUMN_LIST = ", ".join(
    f"coalesce(a.zone_id, s.zone_id) AS zone_id" if c == "zone_id" else f"s.{c}"
    for c in schemas.CLEANED_NAMES)

# The whole cleaning run as common table expressions ending in ``cleaned``.
CLEANED_DELIVERIES_CTE = f"""
{HANDLED_MISSING_CTE},
deduped AS (
  SELECT {RAW_COLUMN_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id
             ORDER BY delivered_time DESC NULLS FIRST, record_seq DESC) AS _rn
    FROM handled) WHERE _rn = 1),
timed AS (
  SELECT *, {DURATION_SQL} AS duration_min,
         CAST(hour(dispatch_time) // 4 AS INTEGER) AS dispatch_hour_bucket
  FROM deduped),
quartiles AS (
  SELECT zone_id, dispatch_hour_bucket,
         quantile_cont(duration_min, 0.25) AS q1, quantile_cont(duration_min, 0.75) AS q3
  FROM timed WHERE zone_id IS NOT NULL AND dispatch_hour_bucket IS NOT NULL
  GROUP BY zone_id, dispatch_hour_bucket),
flagged AS (
  SELECT t.*, NOT coalesce(t.duration_min BETWEEN q.q1 - 1.5 * (q.q3 - q.q1)
                                             AND q.q3 + 1.5 * (q.q3 - q.q1), false) AS is_outlier
  FROM timed t LEFT JOIN quartiles q
    ON t.zone_id = q.zone_id AND t.dispatch_hour_bucket = q.dispatch_hour_bucket),
stripped AS (SELECT * REPLACE ({STRIPPED_LABEL_SQL} AS zone_id) FROM flagged),
cleaned AS (
  SELECT {CLEANED_COLUMN_LIST}
  FROM stripped s LEFT JOIN zone_aliases a ON s.zone_id = a.alias)
"""

CLEAN_DELIVERIES_SQL = f"WITH {CLEANED_DELIVERIES_CTE} SELECT * FROM cleaned"

CLEANED_CSV_ROUND_TRIP_SQL = CLEAN_DELIVERIES_SQL

LOAD_DELIVERY_FEED_SQL = f"SELECT {RAW_COLUMN_LIST} FROM delivery_records"

DELIVERY_QUALITY_REPORT_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE},
before_nulls AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS value FROM delivery_records"
    for c in schemas.RAW_NAMES)}),
after_nulls AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS value FROM cleaned"
    for c in schemas.CLEANED_NAMES)})
SELECT 'before' AS stage, 'rows' AS metric, '*' AS column_name, count(*) AS value FROM delivery_records
UNION ALL SELECT 'before', 'nulls', column_name, value FROM before_nulls WHERE value > 0
UNION ALL SELECT 'before', 'duplicate_ids', 'delivery_id',
       count(*) - count(DISTINCT delivery_id) - max(CASE WHEN delivery_id IS NULL THEN 1 ELSE 0 END)
       FROM delivery_records
UNION ALL SELECT 'before', 'distinct_labels', 'zone_id', count(DISTINCT zone_id) FROM delivery_records
UNION ALL SELECT 'after', 'rows', '*', count(*) FROM cleaned
UNION ALL SELECT 'after', 'outliers', 'is_outlier', count(*) FILTER (WHERE is_outlier) FROM cleaned
UNION ALL SELECT 'after', 'nulls', column_name, value FROM after_nulls WHERE value > 0
"""

CLEANING_AUDIT_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE}
SELECT 'rows_in' AS metric, (SELECT count(*) FROM delivery_records) AS value
UNION ALL SELECT 'dropped_missing_promise',
       (SELECT count(*) FROM delivery_records WHERE promised_window_end IS NULL)
UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM handled) - (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'outliers_flagged', (SELECT count(*) FROM cleaned WHERE is_outlier)
UNION ALL SELECT 'labels_before', (SELECT count(DISTINCT zone_id) FROM flagged)
UNION ALL SELECT 'labels_after', (SELECT count(DISTINCT zone_id) FROM cleaned)
UNION ALL SELECT 'rows_out', (SELECT count(*) FROM cleaned)
"""
