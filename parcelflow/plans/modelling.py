"""Zone and van clustering and the delivery-time (ETA) model."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.columns import duration_minutes, minutes_later, round_half_even, traffic_factor
from parcelflow.operators.joins import broadcast_if_small
from parcelflow.operators.models import fit_gbt, fit_logistic, kmeans_labels, predict, zscore
from parcelflow.operators.ranking import ordinal_codes
from parcelflow.operators.sampling import flag_sample, number_copies
from parcelflow.operators.stats import group_features
from parcelflow.plans import exploration, routing
from parcelflow.plans.cleaning import CLEANED_DELIVERIES_CTE, cleaned_deliveries, latest_deliveries
from parcelflow.session import saved, saved_in_order, table_path, work_path
from parcelflow.sources.tables import DeliveryTables

FEATURES = ["avg_daily_volume", "avg_duration", "failed_attempt_rate"]
ETA_FEATURES = ["distance_km", "dispatch_hour", "zone_code"]
SPLIT_SEED = 42
TEST_SHARE = 0.2


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeliveryTables(spark, data_dir).feed()


def zone_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone features of cleaned non-outlier rows, each standardised
    across zones (population std; constant gives 0)."""
    cleaned = cleaned_deliveries(spark, data_dir).where(~F.col("is_outlier"))
    feats = group_features(cleaned, "zone_id")
    return zscore(feats, FEATURES).select("zone_id", *FEATURES, *[f"{c}_z" for c in FEATURES])


def zone_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """K-means (k = 3, seed 42) on standardised raw-label zone features."""
    raw = _feed(spark, data_dir).withColumn("duration_min", duration_minutes())
    feats = saved_in_order(group_features(raw, "zone_id"))
    scaled = zscore(feats, FEATURES)
    labelled = kmeans_labels(scaled, [f"{c}_z" for c in FEATURES], k)
    return labelled.select("zone_id", *FEATURES, "cluster").orderBy("cluster", "zone_id")


def van_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """K-means (k = 3, seed 42) of the whole fleet's vans by standardised
    workload, mean duration and failed first-attempt rate."""
    cleaned = cleaned_deliveries(spark, data_dir).where(
        ~F.col("is_outlier") & F.col("van_id").isNotNull())
    feats = group_features(cleaned, "van_id", id_col="van_id", volume_name="deliveries")
    feats = saved_in_order(feats)
    cols = ["deliveries", "avg_duration", "failed_attempt_rate"]
    labelled = kmeans_labels(zscore(feats, cols), [f"{c}_z" for c in cols], k)
    return labelled.select("van_id", F.col("deliveries").cast("long"), "avg_duration",
                           "failed_attempt_rate", "cluster")


def with_zone_code(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add the place of each row's zone label among all labels of ``labelled``.

    The codes are sent to the rows after their number is checked. A shuffle would
    bring all rows of a label into one task, and most rows share a few labels.
    """
    codes = broadcast_if_small(saved(ordinal_codes(labelled, "zone_id", "zone_code").withColumnRenamed("zone_id", "_label")))
    joined = rows.join(codes, F.col("zone_id").eqNullSafe(F.col("_label")), "left").drop("_label")
    return joined.withColumn("zone_code", F.coalesce(F.col("zone_code"), F.lit(-1)))


def modelling_rows(raw: DataFrame) -> DataFrame:
    """Rows with a known distance and duration, with the model features; the
    zone code is assigned over all raw labels before any split."""
    rows = (raw.withColumn("duration_min", duration_minutes())
            .where(F.col("distance_km").isNotNull() & F.col("duration_min").isNotNull())
            .withColumn("dispatch_hour", F.hour("dispatch_time")))
    return with_zone_code(rows, raw).select("record_seq", "delivery_id", "duration_min", *ETA_FEATURES)


def split_rows(rows: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Flag exactly ceil(share * n) rows as held out, chosen by a seeded hash
    of the record sequence number (repeatable, partitioning-independent).
    Replayed copies share a sequence number, so copies are numbered first."""
    numbered = number_copies(rows, ["record_seq"])
    held_out = math.ceil(test_share * numbered.count())
    return flag_sample(numbered, ["record_seq", "_copy"], held_out, seed, "is_test").drop("_copy")


class EtaModel:
    """The fitted delivery-time model with its training and test rows."""

    def __init__(self, spark: SparkSession, data_dir: str, max_iter: int = 40):
        rows = split_rows(modelling_rows(_feed(spark, data_dir)))
        self.rows = rows
        self.train = rows.where(~F.col("is_test"))
        self.test = rows.where(F.col("is_test"))
        self.model = fit_gbt(self.train, ETA_FEATURES, "duration_min", max_iter=max_iter)

    def predictions(self) -> DataFrame:
        return predict(self.model, self.test, "predicted_min")

    def errors(self) -> DataFrame:
        train_mean = self.train.agg(F.avg("duration_min")).scalar()
        preds = self.predictions()
        return preds.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(F.abs(F.col("duration_min") - F.col("predicted_min"))).alias("mae"),
            F.avg(F.abs(F.col("duration_min") - train_mean)).alias("baseline_mae"))

    def importances(self, spark: SparkSession) -> DataFrame:
        values = self.model.stages[-1].featureImportances.toArray().tolist()
        table = spark.createDataFrame(list(zip(ETA_FEATURES, [float(v) for v in values])),
                                      "feature string, importance double")
        return table.select("feature", round_half_even("importance", 3).alias("importance"))


_MODELS: dict[tuple, EtaModel] = {}


def _feed_version(spark: SparkSession, data_dir: str) -> int | None:
    """A number that changes with the names, sizes or times of the feed's files."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = spark.read.parquet(table_path(data_dir, "delivery_records")).select(file.alias("file")).distinct()
    return files.agg(F.bit_xor("file")).first()[0]


def eta_model(spark: SparkSession, data_dir: str) -> EtaModel:
    """The ETA model for a data folder, fitted once per session and again when
    the feed's files have changed."""
    key = (spark.sparkContext.applicationId, data_dir, _feed_version(spark, data_dir))
    if key not in _MODELS:
        _MODELS[key] = EtaModel(spark, data_dir)
    return _MODELS[key]


def eta_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact 80/20 split of the modelling rows."""
    return split_rows(modelling_rows(_feed(spark, data_dir)).select("record_seq", "delivery_id"))


def eta_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions of duration for the held-out rows."""
    return eta_model(spark, data_dir).predictions().select(
        "record_seq", "delivery_id", "duration_min", "predicted_min")


def eta_mean_absolute_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out mean absolute error beside the predict-the-mean baseline."""
    return eta_model(spark, data_dir).errors()


def eta_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of split gain per feature, 3 decimals."""
    return eta_model(spark, data_dir).importances(spark)


def late_delivery_forecast(spark: SparkSession, data_dir: str, days: int = 7, max_iter: int = 40) -> DataFrame:
    """Which deliveries of the latest ``days`` dispatch dates will miss their
    promised window, by a model trained on earlier ones only.

    The model is saved, and the forecast is made with the saved one, as a daily
    job would that trains less often than it forecasts.
    """
    known = latest_deliveries(spark, data_dir).where("distance_km is not null and dispatch_time is not null")
    known = saved(known.select("delivery_id", "zone_id", "dispatch_time", "promised_window_end", "duration_min", "distance_km"))
    rows = with_zone_code(known.withColumn("dispatch_hour", F.hour("dispatch_time")), known)
    begin = rows.agg(F.date_sub(F.max(F.to_date("dispatch_time")), days - 1)).first()[0]
    recent = F.to_date("dispatch_time") >= F.lit(begin)
    path = work_path(spark, "delivery_time_model")
    fit_gbt(rows.where(~recent & F.col("duration_min").isNotNull()), ETA_FEATURES, "duration_min", max_iter=max_iter).write().save(path)
    scored = predict(PipelineModel.load(path), rows.where(recent), "predicted_min")
    scored = scored.withColumn("expected_arrival", minutes_later("dispatch_time", "predicted_min"))
    return scored.select("delivery_id", "dispatch_time", "promised_window_end", "predicted_min", "expected_arrival",
                         (F.col("expected_arrival") > F.col("promised_window_end")).alias("will_miss"))


def first_attempt_risk(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """How likely each delivery of the latest ``days`` dispatch dates is to fail at
    the first attempt, by its distance and traffic, so that risky ones can be
    announced. Learnt from earlier dates only; null if these don't settle the risk."""
    zones = broadcast_if_small(DeliveryTables(spark, data_dir).zones().select("zone_id", "congestion"))
    known = latest_deliveries(spark, data_dir).where("distance_km is not null and dispatch_time is not null").join(zones, "zone_id")
    rows = saved(known.select("delivery_id", F.to_date("dispatch_time").alias("date"), "distance_km", traffic_factor().alias("traffic"),
                              (~F.col("first_attempt_success")).alias("failed")))
    begin = rows.agg(F.date_sub(F.max("date"), days - 1)).first()[0]
    fit = fit_logistic(rows.where(F.col("date") < F.lit(begin)), ["distance_km", "traffic"], "failed")
    risk = F.lit(None).cast("double")
    if fit:
        risk = 1 / (1 + F.exp(-(fit[0] + fit[1] * F.col("distance_km") + fit[2] * F.col("traffic"))))
    return rows.where(F.col("date") >= F.lit(begin)).select("delivery_id", risk.alias("fail_risk"))


def planning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration and planning job on the raw feed.

    Writes mean duration by zone and by hour, the zone clusters, the model's
    held-out error and the busiest van-day's route under one output folder,
    and returns a (table, rows) listing of what was written.
    """
    out = work_path(spark, "planning_run")
    model = eta_model(spark, data_dir)
    tables = {
        "avg_duration_by_zone": exploration.avg_duration_by_zone(spark, data_dir),
        "avg_duration_by_hour": exploration.avg_duration_by_hour(spark, data_dir),
        "zone_clusters": zone_clusters(spark, data_dir),
        "eta_mean_absolute_error": model.errors(),
        "eta_feature_importances": model.importances(spark),
        "busiest_van_day_route": routing.busiest_van_day_route(spark, data_dir),
    }
    listing = None
    for name, table in tables.items():
        path = f"{out}/{name}"
        table.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        listing = written if listing is None else listing.unionByName(written)
    return listing


# --- equivalent SQL (DuckDB) ---------------------------------------------

ZONE_FEATURES_SCALED_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE},
feats AS (SELECT zone_id, count(delivery_id) AS avg_daily_volume, avg(duration_min) AS avg_duration,
                 1 - avg(CAST(first_attempt_success AS DOUBLE)) AS failed_attempt_rate
          FROM cleaned WHERE NOT is_outlier AND zone_id IS NOT NULL GROUP BY zone_id),
m AS (SELECT avg(avg_daily_volume) AS mv, stddev_pop(avg_daily_volume) AS sv,
             avg(avg_duration) AS md, stddev_pop(avg_duration) AS sd,
             avg(failed_attempt_rate) AS mf, stddev_pop(failed_attempt_rate) AS sf FROM feats)
SELECT zone_id, avg_daily_volume, avg_duration, failed_attempt_rate,
       CASE WHEN sv = 0 THEN 0.0 ELSE (avg_daily_volume - mv) / sv END AS avg_daily_volume_z,
       CASE WHEN sd = 0 THEN 0.0 ELSE (avg_duration - md) / sd END AS avg_duration_z,
       CASE WHEN sf = 0 THEN 0.0 ELSE (failed_attempt_rate - mf) / sf END AS failed_attempt_rate_z
FROM feats, m
"""
