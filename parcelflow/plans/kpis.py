"""Dashboard KPIs and checks over the cleaned deliveries.

On-time rate counts a delivery as on time when it was handed over no later
than the promised window end, over rows where both are known; the window
start is ignored because dispatch can begin before the window opens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions.columns import baseline_eta_minutes, minutes_later, outcome_from_flag, rate_card_cost, week_start
from parcelflow.operators.joins import broadcast_if_small
from parcelflow.operators.quantiles import exact_quantiles
from parcelflow.operators.ranking import missing_runs
from parcelflow.operators.stats import delivery_kpis as kpi_table
from parcelflow.plans.cleaning import CLEANED_DELIVERIES_CTE, cleaned_deliveries, latest_deliveries
from parcelflow.session import saved
from parcelflow.sources.tables import DeliveryTables


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline KPIs and the delivery count over all cleaned rows."""
    return kpi_table(latest_deliveries(spark, data_dir))


def delivery_kpis_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPIs per standardised zone (a null zone is its own row)."""
    return kpi_table(latest_deliveries(spark, data_dir), ["zone_id"])


def delivery_kpis_by_zone_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPIs per standardised zone and dispatch date."""
    cleaned = latest_deliveries(spark, data_dir)
    return kpi_table(cleaned, ["zone_id", F.to_date("dispatch_time").alias("date")])


def depot_week_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPIs per depot and dispatch week (weeks start on Monday); a null
    dispatch time forms its own week."""
    cleaned = latest_deliveries(spark, data_dir)
    return kpi_table(cleaned, ["depot_id", week_start("dispatch_time").alias("week_start")])


def van_week_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per van and dispatch week: deliveries, first-attempt rate and on-time
    rate, beside the fleet's median of each rate that week (exact medians
    over the vans active in the week), to flag vans that fall behind."""
    cleaned = latest_deliveries(spark, data_dir).where(
        F.col("van_id").isNotNull() & F.col("dispatch_time").isNotNull())
    vans = saved(kpi_table(cleaned, ["van_id", week_start("dispatch_time").alias("week_start")]).select(
        "van_id", "week_start", "deliveries", "first_attempt_rate", "on_time_rate"))
    medians = exact_quantiles(vans, ["week_start"], "first_attempt_rate",
                              {"fleet_first_attempt_median": 0.5}).drop("n").join(
        exact_quantiles(vans, ["week_start"], "on_time_rate",
                        {"fleet_on_time_median": 0.5}).drop("n"), on="week_start", how="full")
    return vans.join(medians, on="week_start", how="left").select(
        "van_id", "week_start", "deliveries", "first_attempt_rate", "fleet_first_attempt_median",
        "on_time_rate", "fleet_on_time_median")


def outcome_flag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per zone whose outcome agrees with, contradicts or is unknown
    against the first-attempt flag it derives from."""
    cleaned = cleaned_deliveries(spark, data_dir)
    expected = outcome_from_flag("first_attempt_success")
    status = (F.when(F.col("delivery_outcome").eqNullSafe(expected) & expected.isNotNull(), "consistent")
              .when(F.col("delivery_outcome") == F.lit("UNKNOWN"), "unknown")
              .otherwise("contradicts"))
    return cleaned.groupBy("zone_id", status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned deliveries with their zone's base distance and congestion."""
    t = DeliveryTables(spark, data_dir)
    zones = broadcast_if_small(t.zones())
    cleaned = latest_deliveries(spark, data_dir)
    return cleaned.join(zones, on="zone_id", how="left").select(
        "delivery_id", "zone_id", "base_distance_km", "congestion")


def rate_card_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charged cost against the rate card from distance and weight, per zone.
    Only deliveries with both count; a zone without any keeps its row."""
    cleaned = cleaned_deliveries(spark, data_dir).withColumn("_rate", rate_card_cost())
    return cleaned.groupBy("zone_id").agg(
        F.count("_rate").alias("n"),
        F.avg("_rate").alias("mean_rate_card"),
        F.avg(F.when(F.col("_rate").isNotNull(), F.col("transport_cost"))).alias("mean_cost"),
        F.avg(F.col("transport_cost") - F.col("_rate")).alias("mean_gap"))


def eta_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the deterministic travel-time rule against actual durations,
    per canonical zone, over cleaned non-outlier rows."""
    t = DeliveryTables(spark, data_dir)
    zones = broadcast_if_small(t.zones().select("zone_id", "congestion"))
    cleaned = cleaned_deliveries(spark, data_dir).where(
        ~F.col("is_outlier") & F.col("distance_km").isNotNull()
        & F.col("dispatch_time").isNotNull() & F.col("duration_min").isNotNull())
    scored = cleaned.join(zones, on="zone_id", how="inner").withColumn(
        "_err", F.col("duration_min") - baseline_eta_minutes())
    return scored.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("_err")).alias("mae_min"),
        F.avg("_err").alias("bias_min"))


def expected_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each cleaned delivery should arrive by the travel-time rule; null if
    its distance, dispatch time or zone is unknown."""
    zones = broadcast_if_small(DeliveryTables(spark, data_dir).zones().select("zone_id", "congestion"))
    rows = latest_deliveries(spark, data_dir).join(zones, "zone_id", "left").withColumn("baseline_min", baseline_eta_minutes())
    return rows.select("delivery_id", "baseline_min", minutes_later("dispatch_time", "baseline_min").alias("expected_arrival"))


def zone_hour_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, mean duration and van hours per day for each zone and hour of
    dispatch, to plan how many vans each zone needs by hour."""
    cleaned = latest_deliveries(spark, data_dir)
    hours = saved(cleaned.groupBy("zone_id", F.hour("dispatch_time").alias("dispatch_hour")).agg(
        F.count("*").alias("deliveries"), F.avg("duration_min").alias("avg_duration_min"), (F.sum("duration_min") / 60).alias("_hours"),
        F.min(F.to_date("dispatch_time")).alias("_first"), F.max(F.to_date("dispatch_time")).alias("_last")))
    days = hours.agg(F.date_diff(F.max("_last"), F.min("_first")) + 1).scalar()
    return hours.select("zone_id", "dispatch_hour", "deliveries", "avg_duration_min", (F.col("_hours") / days).alias("van_hours_per_day"))


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and on-time rate of each dispatch date as known at the end of
    that date, beside the final figures.

    A delivery's few records are looked at together: once for the final view and
    once for each date that one of them was dispatched on, with the records that
    had arrived by then. So the feed is read and shuffled once, whatever the
    number of dates.
    """
    columns = ["delivery_id", "record_seq", "dispatch_time", "delivered_time", "promised_window_end", "received_at"]
    records = DeliveryTables(spark, data_dir).feed().select(columns).where("promised_window_end is not null")
    records = records.withColumn("date", F.to_date("dispatch_time"))
    dated = records.withColumn("dates", F.collect_set("date").over(Window.partitionBy("delivery_id")))
    # A null view is the final one.
    views = F.concat("dates", F.array(F.lit(None).cast("date")))
    seen = dated.withColumn("view", F.explode(views)).where("view is null or received_at < date_add(view, 1)")
    on_time = F.col("delivered_time") <= F.col("promised_window_end")
    newest = F.struct(F.col("delivered_time").isNull(), "delivered_time", "record_seq")
    kept = seen.groupBy("delivery_id", "view").agg(F.max_by(F.struct("date", on_time.cast("double").alias("on_time")), newest).alias("kept"))
    final = F.col("view").isNull()
    kept = kept.select("view", "kept.*").where(F.col("date").isNotNull() & (final | (F.col("view") == F.col("date"))))
    return kept.groupBy("date").agg(
        F.count_if(~final).alias("deliveries_first"), F.count_if(final).alias("deliveries_final"),
        F.avg(F.when(~final, F.col("on_time"))).alias("on_time_rate_first"), F.avg(F.when(final, F.col("on_time"))).alias("on_time_rate_final"))


def delivery_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of delivery numbers that the cleaned table lacks, told apart by
    whether a record was received, and all malformed ids.

    A delivery is cleaned away if none of its records has a promised end.
    """
    feed = DeliveryTables(spark, data_dir).feed()
    ids = saved(feed.groupBy("delivery_id").agg(F.max(F.col("promised_window_end").isNotNull()).alias("kept")))
    well_formed = F.col("delivery_id").rlike(r"\AD[0-9]{12}\z")
    numbers = ids.where(well_formed).select(F.substring("delivery_id", 2, 12).cast("long").alias("number"), "kept")
    runs = missing_runs(numbers, "number", "kept").select(
        F.when(F.col("listed"), "dropped").otherwise("never_received").alias("issue"), F.col("first").alias("first_number"),
        F.col("last").alias("last_number"), F.lit(None).cast("string").alias("malformed_id"), (F.col("last") - F.col("first") + 1).alias("deliveries"))
    nothing = F.lit(None).cast("long")
    return runs.union(ids.where(~well_formed).select(F.lit("malformed"), nothing, nothing, "delivery_id", F.lit(1).cast("long")))


def outlier_rate_by_zone_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned deliveries flagged as duration outliers per
    standardised zone and 4-hour dispatch bucket (null keys are groups)."""
    cleaned = cleaned_deliveries(spark, data_dir)
    return cleaned.groupBy("zone_id", "dispatch_hour_bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_outlier")).alias("outliers"),
        F.avg(F.col("is_outlier").cast("double")).alias("outlier_rate"))


def zone_day_kpi_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per standardised zone and dispatch date: deliveries, on-time count and
    the trailing on-time rate over that date and the six earlier dates
    present for the zone (on-time deliveries over deliveries with both times
    known); null until seven dates are present.

    The window is partitioned by zone over one row per zone and date, so each
    partition is bounded by the calendar, not by the data volume.
    """
    cleaned = latest_deliveries(spark, data_dir).where(F.col("dispatch_time").isNotNull())
    known = F.col("delivered_time").isNotNull() & F.col("promised_window_end").isNotNull()
    daily = cleaned.groupBy("zone_id", F.to_date("dispatch_time").alias("date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(known & (F.col("delivered_time") <= F.col("promised_window_end"))).alias("on_time"),
        F.count_if(known).alias("with_promise"))
    w = Window.partitionBy("zone_id").orderBy("date").rowsBetween(-(days - 1), 0)
    full = F.count(F.lit(1)).over(w) == days
    rate = F.sum("on_time").over(w) / F.sum("with_promise").over(w)
    return daily.select("zone_id", "date", "deliveries", "on_time",
                        F.when(full & (F.sum("with_promise").over(w) > 0), rate).alias("trailing_on_time_rate"))


# --- equivalent SQL (DuckDB) ---------------------------------------------

KPI_SELECT_SQL = """
count(*) AS deliveries,
avg(CASE WHEN delivered_time IS NOT NULL AND promised_window_end IS NOT NULL
         THEN CAST(delivered_time <= promised_window_end AS DOUBLE) END) AS on_time_rate,
avg(transport_cost) AS cost_per_delivery,
avg(duration_min) AS avg_delivery_time_min,
avg(CAST(first_attempt_success AS DOUBLE)) AS first_attempt_rate
"""

DELIVERY_KPIS_SQL = f"WITH {CLEANED_DELIVERIES_CTE} SELECT {KPI_SELECT_SQL} FROM cleaned"

DELIVERY_KPIS_BY_ZONE_SQL = (
    f"WITH {CLEANED_DELIVERIES_CTE} SELECT zone_id, {KPI_SELECT_SQL} FROM cleaned GROUP BY zone_id")

DELIVERY_KPIS_BY_ZONE_DAY_SQL = (
    f"WITH {CLEANED_DELIVERIES_CTE} SELECT zone_id, CAST(dispatch_time AS DATE) AS date, "
    f"{KPI_SELECT_SQL} FROM cleaned GROUP BY 1, 2")

OUTCOME_FLAG_CONSISTENCY_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE}
SELECT zone_id,
       CASE WHEN delivery_outcome = (CASE WHEN first_attempt_success THEN 'DELIVERED'
                                          ELSE 'REDELIVERY_REQUIRED' END) THEN 'consistent'
            WHEN delivery_outcome = 'UNKNOWN' THEN 'unknown'
            ELSE 'contradicts' END AS status,
       count(*) AS rows
FROM cleaned GROUP BY 1, 2
"""

ZONE_LOOKUP_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE}
SELECT c.delivery_id, c.zone_id, z.base_distance_km, z.congestion
FROM cleaned c LEFT JOIN zones z ON c.zone_id = z.zone_id
"""

RATE_CARD_COST_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE},
priced AS (SELECT zone_id, transport_cost,
                  CASE WHEN distance_km IS NOT NULL AND package_weight_kg IS NOT NULL
                       THEN greatest(15, 45 + 3.2 * distance_km + 1.8 * package_weight_kg) END AS rate
           FROM cleaned)
SELECT zone_id, count(rate) AS n, avg(rate) AS mean_rate_card,
       avg(transport_cost) FILTER (WHERE rate IS NOT NULL) AS mean_cost,
       avg(transport_cost - rate) AS mean_gap
FROM priced GROUP BY zone_id
"""

ETA_BASELINE_ERROR_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE},
scored AS (
  SELECT c.zone_id, c.duration_min - greatest(4.0, c.distance_km / 28 * 60 * z.congestion
            * (1 + 0.15 * sin(isodow(c.dispatch_time) - 1))) AS err
  FROM cleaned c JOIN zones z ON c.zone_id = z.zone_id
  WHERE NOT c.is_outlier AND c.distance_km IS NOT NULL AND c.dispatch_time IS NOT NULL
    AND c.duration_min IS NOT NULL)
SELECT zone_id, count(*) AS n, avg(abs(err)) AS mae_min, avg(err) AS bias_min
FROM scored GROUP BY zone_id
"""

OUTLIER_RATE_BY_ZONE_BUCKET_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE}
SELECT zone_id, dispatch_hour_bucket, count(*) AS rows,
       count(*) FILTER (WHERE is_outlier) AS outliers,
       avg(CAST(is_outlier AS DOUBLE)) AS outlier_rate
FROM cleaned GROUP BY 1, 2
"""

ZONE_DAY_KPI_TREND_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE},
daily AS (
  SELECT zone_id, CAST(dispatch_time AS DATE) AS date, count(*) AS deliveries,
         count(*) FILTER (WHERE delivered_time IS NOT NULL AND promised_window_end IS NOT NULL
                          AND delivered_time <= promised_window_end) AS on_time,
         count(*) FILTER (WHERE delivered_time IS NOT NULL AND promised_window_end IS NOT NULL)
           AS with_promise
  FROM cleaned WHERE dispatch_time IS NOT NULL GROUP BY 1, 2)
SELECT zone_id, date, deliveries, on_time,
       CASE WHEN count(*) OVER w = 7 AND sum(with_promise) OVER w > 0
            THEN sum(on_time) OVER w / sum(with_promise) OVER w END AS trailing_on_time_rate
FROM daily
WINDOW w AS (PARTITION BY zone_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DEPOT_WEEK_KPIS_SQL = (
    f"WITH {CLEANED_DELIVERIES_CTE} SELECT depot_id, CAST(date_trunc('week', dispatch_time) AS DATE) "
    f"AS week_start, {KPI_SELECT_SQL} FROM cleaned GROUP BY 1, 2")

VAN_WEEK_RELIABILITY_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE},
vans AS (
  SELECT van_id, CAST(date_trunc('week', dispatch_time) AS DATE) AS week_start, {KPI_SELECT_SQL}
  FROM cleaned WHERE van_id IS NOT NULL AND dispatch_time IS NOT NULL GROUP BY 1, 2),
med AS (
  SELECT week_start, quantile_cont(first_attempt_rate, 0.5) AS fleet_first_attempt_median,
         quantile_cont(on_time_rate, 0.5) AS fleet_on_time_median
  FROM vans GROUP BY week_start)
SELECT v.van_id, v.week_start, v.deliveries, v.first_attempt_rate, m.fleet_first_attempt_median,
       v.on_time_rate, m.fleet_on_time_median
FROM vans v LEFT JOIN med m ON v.week_start = m.week_start
"""

BASELINE_MINUTES_SQL = """greatest(4.0, c.distance_km / 28.0 * 60.0 * (z.congestion *
  (1.0 + 0.15 * sin(isodow(c.dispatch_time) - 1))))"""

EXPECTED_ARRIVAL_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE},
b AS (SELECT c.delivery_id, c.dispatch_time, CASE WHEN c.distance_km IS NOT NULL AND c.dispatch_time IS NOT NULL
             AND z.congestion IS NOT NULL THEN {BASELINE_MINUTES_SQL} END AS baseline_min
      FROM cleaned c LEFT JOIN zones z ON c.zone_id = z.zone_id)
SELECT delivery_id, baseline_min,
       dispatch_time + to_microseconds(CAST(round(baseline_min * 60000000.0) AS BIGINT)) AS expected_arrival
FROM b
"""

ZONE_HOUR_STAFFING_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE}
SELECT zone_id, CAST(hour(dispatch_time) AS INTEGER) AS dispatch_hour, count(*) AS deliveries, avg(duration_min) AS avg_duration_min,
       sum(duration_min) / 60 / (SELECT date_diff('day', min(dispatch_time)::DATE, max(dispatch_time)::DATE) + 1 FROM cleaned)
         AS van_hours_per_day
FROM cleaned GROUP BY 1, 2
"""

# One ranking of all records known by then for each date.
KPI_RESTATEMENT_SQL = """
WITH r AS (SELECT *, dispatch_time::DATE AS date, CAST(delivered_time <= promised_window_end AS DOUBLE) AS on_time
           FROM delivery_records WHERE promised_window_end IS NOT NULL),
views AS (SELECT DISTINCT date AS view, date + INTERVAL 1 DAY AS until FROM r WHERE date IS NOT NULL
          UNION ALL SELECT NULL, TIMESTAMP '9999-01-01'),
ranked AS (SELECT v.view, r.*, row_number() OVER (PARTITION BY v.view, delivery_id
             ORDER BY delivered_time DESC NULLS FIRST, record_seq DESC) AS rn
           FROM views v JOIN r ON r.received_at < v.until)
SELECT date, count(view) AS deliveries_first, count(*) - count(view) AS deliveries_final,
       avg(on_time) FILTER (WHERE view IS NOT NULL) AS on_time_rate_first, avg(on_time) FILTER (WHERE view IS NULL) AS on_time_rate_final
FROM ranked WHERE rn = 1 AND date IS NOT NULL AND (view IS NULL OR view = date) GROUP BY date
"""

DELIVERY_NUMBER_GAPS_SQL = r"""
WITH ids AS (SELECT delivery_id, bool_or(promised_window_end IS NOT NULL) AS kept,
                    regexp_full_match(delivery_id, 'D[0-9]{12}') AS formed FROM delivery_records GROUP BY 1),
n AS (SELECT CAST(substr(delivery_id, 2) AS BIGINT) AS number, kept FROM ids WHERE formed),
gaps AS (SELECT lag(number) OVER (ORDER BY number) + 1 AS first_number, number - 1 AS last_number FROM n),
islands AS (SELECT number, number - row_number() OVER (ORDER BY number) AS island FROM n WHERE NOT kept)
SELECT 'never_received' AS issue, first_number, last_number, NULL::VARCHAR AS malformed_id, last_number - first_number + 1 AS deliveries
FROM gaps WHERE first_number <= last_number
UNION ALL SELECT 'dropped', min(number), max(number), NULL, count(*) FROM islands GROUP BY island
UNION ALL SELECT 'malformed', NULL, NULL, delivery_id, 1 FROM ids WHERE NOT formed
"""
