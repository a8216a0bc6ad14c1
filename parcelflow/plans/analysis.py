"""Statistics and chart tables over the per-delivery analysis extract.

The report job fills missing weights with the median weight, saves the
filled extract, describes and correlates the five numeric measures, and
builds the six tables behind the distribution, bar, scatter, box, heatmap
and trend charts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.functions.columns import round_half_even
from parcelflow.operators import charts
from parcelflow.operators.cleaning import fill_with_median
from parcelflow.operators.quantiles import approx_quantiles, exact_quantiles
from parcelflow.operators.joins import broadcast_if_small
from parcelflow.operators.stats import describe, pearson_matrix, plane_fit, trailing_mean
from parcelflow.plans.cleaning import CLEANED_DELIVERIES_CTE, cleaned_deliveries
from parcelflow.session import saved, work_path
from parcelflow.sources.csv_io import read_csv_declared, write_csv
from parcelflow.sources.tables import DeliveryTables

MEASURES = schemas.ANALYSIS_MEASURES
SUMMARY_HEADER = ["variable", "count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def _extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return DeliveryTables(spark, data_dir).analysis()


def filled_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis extract with null weights set to the exact median weight."""
    return fill_with_median(_extract(spark, data_dir), "package_weight_kg")


def summary_table(filled: DataFrame) -> DataFrame:
    """Describe the five measures: one row per variable, in report order."""
    return describe(filled, MEASURES).orderBy("_order").drop("_order")


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """Save statistics as one CSV file headed variable,count,...,25%,50%,75%,max.

    The table has one row per variable (five rows), so a single file is safe.
    """
    out = summary.select([F.col(c).alias(h) for c, h in zip(
        ["variable", "count", "mean", "std", "min", "p25", "p50", "p75", "max"], SUMMARY_HEADER)])
    write_csv(out, path, single_file=True)


# --- queries -------------------------------------------------------------


def median_cost_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median transport cost per zone, ascending."""
    q = exact_quantiles(_extract(spark, data_dir), ["zone"], "transport_cost", {"median_cost": 0.5})
    return q.select("zone", "median_cost").orderBy(F.col("median_cost").asc_nulls_last(), "zone")


def approx_median_cost_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median transport cost per zone, with the exact row count."""
    q = approx_quantiles(_extract(spark, data_dir), ["zone"], "transport_cost", {"median_cost": 0.5})
    return q.select("zone", F.col("n").cast("long"), "median_cost")


def analysis_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill weights with the median, save the extract as a headed CSV
    (overwriting) and return the saved rows read back."""
    path = work_path(spark, "analysis_filled")
    write_csv(filled_extract(spark, data_dir), path)
    return read_csv_declared(spark, path, schemas.ANALYSIS_SCHEMA)


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the five filled measures,
    also saved as a statistics CSV file."""
    summary = saved(summary_table(filled_extract(spark, data_dir)))
    write_summary_csv(summary, work_path(spark, "summary_stats"))
    return summary


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the five filled measures."""
    return pearson_matrix(filled_extract(spark, data_dir), MEASURES)


def correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation grid at two decimals, one row per variable."""
    return heatmap_grid(pearson_matrix(filled_extract(spark, data_dir), MEASURES))


def heatmap_grid(matrix: DataFrame) -> DataFrame:
    """Correlations listed by pair as a grid at two decimals."""
    corr = matrix.withColumn("corr", round_half_even("corr", 2))
    grid = charts.pivot_grid(corr, "x", "y", "corr", MEASURES)
    order = F.array_position(F.array(*[F.lit(c) for c in MEASURES]), F.col("variable"))
    return grid.orderBy(order).select("variable", *MEASURES)


def daily_mean_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean transport cost per calendar date."""
    return (_extract(spark, data_dir).where(F.col("date").isNotNull())
            .groupBy("date").agg(F.avg("transport_cost").alias("mean_cost")))


def cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean cost and its trailing five-row rolling mean, by date.

    The rolling window runs over the small daily table (one row per date).
    """
    daily = daily_mean_cost(spark, data_dir)
    return trailing_mean(daily, "date", "mean_cost", 5, "rolling_mean_5").orderBy("date")


def delivery_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-time counts in 30 equal-width bins, empty bins included."""
    return charts.histogram(_extract(spark, data_dir), "delivery_time_min", 30).orderBy("bin")


def delivery_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of delivery times on 200 points, scaled to the histogram."""
    return charts.gaussian_density(_extract(spark, data_dir), "delivery_time_min", 30, 200).orderBy("point")


def avg_cost_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean transport cost per zone, highest first."""
    return (_extract(spark, data_dir).groupBy("zone").agg(F.avg("transport_cost").alias("avg_cost"))
            .orderBy(F.col("avg_cost").desc_nulls_last(), "zone"))


def mean_delivery_time_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery time per zone, in the order of zones."""
    return (_extract(spark, data_dir).groupBy("zone")
            .agg(F.avg("delivery_time_min").alias("mean_delivery_time_min")).orderBy("zone"))


def rate_card_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a delivery costs per zone: a fixed part, per kilometre and per
    kilogram, by least squares over the filled extract."""
    fit = plane_fit(filled_extract(spark, data_dir), "zone", "transport_cost", "distance_km", "package_weight_kg")
    return fit.toDF("zone", "n", "fixed_cost", "cost_per_km", "cost_per_kg", "r2")


def scatter_sample(spark: SparkSession, data_dir: str, per_zone: int = 500) -> DataFrame:
    """A scatter chart's points, at most ``per_zone`` of each zone, so that the
    chart stays readable however many deliveries there are.

    Points are chosen by a hash of the delivery id, so the choice doesn't depend on
    partitions. Each task keeps only as many as can be chosen before the shuffle.
    """
    order = Window.partitionBy("zone").orderBy(F.xxhash64("delivery_id"), "delivery_id")
    ranked = distance_time_points(spark, data_dir).withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= per_zone).drop("_rank")


def distance_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per zone and cell of a distance and delivery-time grid: the
    scatter chart of a table with too many points to draw."""
    grid = charts.grid_counts(_extract(spark, data_dir), "zone", "distance_km", "delivery_time_min")
    return grid.toDF("zone", "distance_bin", "time_bin", "distance_start", "time_start", "deliveries")


def analysis_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis extract from the raw feed, save it as a headed CSV and
    return the saved rows: cleaned deliveries of known zones and distances that
    aren't outliers."""
    zones = broadcast_if_small(DeliveryTables(spark, data_dir).zones().select("zone_id").distinct())
    usual = cleaned_deliveries(spark, data_dir).where(~F.col("is_outlier") & F.col("distance_km").isNotNull())
    extract = usual.join(zones, "zone_id", "left_semi").withColumns({
        "date": F.to_date("dispatch_time"), "zone": F.col("zone_id"), "delivery_time_min": round_half_even("duration_min", 1)})
    path = work_path(spark, "analysis_extract")
    write_csv(extract.select(schemas.ANALYSIS_NAMES), path)
    return read_csv_declared(spark, path, schemas.ANALYSIS_SCHEMA)


def distance_time_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery's distance and time with its zone, for the scatter chart."""
    return (_extract(spark, data_dir)
            .where(F.col("distance_km").isNotNull() & F.col("delivery_time_min").isNotNull())
            .select("delivery_id", "distance_km", "delivery_time_min", "zone"))


def cost_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of transport cost per zone, ordered by median."""
    return charts.box_stats(_extract(spark, data_dir), "zone", "transport_cost").orderBy("position")


def measure_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, time and cost of every record standardised against the table
    (population standard deviation; a constant column gives 0)."""
    extract = _extract(spark, data_dir)
    cols = ["distance_km", "delivery_time_min", "transport_cost"]
    moments = extract.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c)
                            for c in cols])
    sc = charts.as_scalars(moments)
    z = {}
    for c in cols:
        m, s = sc[c]["m"], sc[c]["s"]
        z[f"{c}_z"] = F.when(F.col(c).isNull(), None).when(s == 0, F.lit(0.0)).otherwise(
            (F.col(c) - m) / s)
    return extract.select("delivery_id", *[expr.alias(name) for name, expr in z.items()])


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole statistics and chart job.

    Saves the filled extract, the statistics file and every chart table under
    one fresh output folder, and returns a (table, rows) listing of what was
    written.
    """
    out = work_path(spark, "analysis_report")
    filled = saved(filled_extract(spark, data_dir))
    write_csv(filled, f"{out}/filled_extract")
    summary = saved(summary_table(filled))
    correlations = saved(pearson_matrix(filled, MEASURES))
    write_summary_csv(summary, f"{out}/summary_stats")
    tables = {
        "summary_statistics": summary,
        "correlation_matrix": correlations,
        "correlation_heatmap": heatmap_grid(correlations),
        "delivery_time_histogram": charts.histogram(filled, "delivery_time_min", 30),
        "delivery_time_density": charts.gaussian_density(filled, "delivery_time_min", 30, 200),
        "avg_cost_by_zone": filled.groupBy("zone").agg(F.avg("transport_cost").alias("avg_cost")),
        "distance_time_points": filled.where(
            F.col("distance_km").isNotNull() & F.col("delivery_time_min").isNotNull())
        .select("delivery_id", "distance_km", "delivery_time_min", "zone"),
        "cost_box_stats": charts.box_stats(filled, "zone", "transport_cost"),
        "cost_trend": trailing_mean(
            filled.groupBy("date").agg(F.avg("transport_cost").alias("mean_cost")),
            "date", "mean_cost", 5, "rolling_mean_5"),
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

FILLED_EXTRACT_CTE = """
filled AS (
  SELECT * REPLACE (coalesce(package_weight_kg,
      (SELECT quantile_cont(package_weight_kg, 0.5) FROM analysis_records)) AS package_weight_kg)
  FROM analysis_records)
"""

MEDIAN_COST_BY_ZONE_SQL = """
SELECT zone, quantile_cont(transport_cost, 0.5) AS median_cost
FROM analysis_records WHERE zone IS NOT NULL GROUP BY zone ORDER BY median_cost, zone
"""

ANALYSIS_MEDIAN_FILL_SQL = f"WITH {FILLED_EXTRACT_CTE} SELECT * FROM filled"

SUMMARY_STATISTICS_SQL = f"WITH {FILLED_EXTRACT_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS variable, CAST(count({c}) AS DOUBLE) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM filled"
    for c in MEASURES)

CORRELATION_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, "
    + (f"CASE WHEN regr_sxx({x}, {x}) > 0 THEN 1.0 END" if x == y else
       f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
       f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")
    + " AS corr FROM filled"
    for x in MEASURES for y in MEASURES)

CORRELATION_MATRIX_SQL = f"WITH {FILLED_EXTRACT_CTE} {CORRELATION_PAIRS_SQL}"

CORRELATION_HEATMAP_SQL = f"""
WITH {FILLED_EXTRACT_CTE}, pairs AS ({CORRELATION_PAIRS_SQL})
SELECT x AS variable,
       {", ".join(f"max(CASE WHEN y = '{y}' THEN round_even(corr * 100, 0) / 100 END) AS {y}"
                  for y in MEASURES)}
FROM pairs GROUP BY x
"""

DAILY_MEAN_COST_SQL = """
SELECT date, avg(transport_cost) AS mean_cost FROM analysis_records
WHERE date IS NOT NULL GROUP BY date
"""

COST_TREND_SQL = f"""
WITH daily AS ({DAILY_MEAN_COST_SQL})
SELECT date, mean_cost,
       CASE WHEN count(mean_cost) OVER w = 5 THEN avg(mean_cost) OVER w END AS rolling_mean_5
FROM daily
WINDOW w AS (ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
ORDER BY date
"""

VALUE_RANGE_CTE = """
stats AS (
  SELECT count(*) AS n, stddev_samp(delivery_time_min) AS sd,
         CASE WHEN min(delivery_time_min) = max(delivery_time_min)
              THEN min(delivery_time_min) - 0.5 ELSE min(delivery_time_min) END AS lo,
         CASE WHEN min(delivery_time_min) = max(delivery_time_min)
              THEN max(delivery_time_min) + 0.5 ELSE max(delivery_time_min) END AS hi
  FROM analysis_records WHERE delivery_time_min IS NOT NULL),
rng AS (SELECT *, (hi - lo) / 30.0 AS step FROM stats)
"""

DELIVERY_TIME_HISTOGRAM_SQL = f"""
WITH {VALUE_RANGE_CTE},
raw_idx AS (
  SELECT a.delivery_time_min AS x, r.lo, r.hi, r.step,
         CAST(least(floor((a.delivery_time_min - r.lo) * (30.0 / (r.hi - r.lo))), 29) AS INTEGER) AS i
  FROM analysis_records a, rng r WHERE a.delivery_time_min IS NOT NULL),
binned AS (
  SELECT CASE WHEN x < lo + i * step THEN i - 1
              WHEN x >= (CASE WHEN i + 1 >= 30 THEN hi ELSE lo + (i + 1) * step END) AND i <> 29
              THEN i + 1 ELSE i END AS bin
  FROM raw_idx),
counts AS (SELECT bin, count(*) AS count FROM binned GROUP BY bin),
grid AS (SELECT CAST(b AS INTEGER) AS bin, lo + b * step AS bin_start,
                CASE WHEN b = 29 THEN hi ELSE lo + (b + 1) * step END AS bin_end
         FROM rng, range(30) t(b))
SELECT g.bin, g.bin_start, g.bin_end, coalesce(c.count, 0) AS count
FROM grid g LEFT JOIN counts c ON g.bin = c.bin ORDER BY g.bin
"""

DELIVERY_TIME_DENSITY_SQL = f"""
WITH {VALUE_RANGE_CTE},
h AS (SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS bw FROM rng),
grid AS (SELECT CAST(p AS INTEGER) AS point,
                CASE WHEN p = 199 THEN hi ELSE lo + p * ((hi - lo) / 199.0) END AS x
         FROM h, range(200) t(p)),
vals AS (SELECT delivery_time_min AS v, count(*) AS c FROM analysis_records
         WHERE delivery_time_min IS NOT NULL GROUP BY 1)
SELECT g.point, g.x,
       CASE WHEN any_value(h.bw) <> 0 THEN sum(v.c * exp(-pow((g.x - v.v) / h.bw, 2) / 2.0))
            * any_value(h.step) / (any_value(h.bw) * sqrt(2 * pi())) END AS density
FROM grid g, vals v, h GROUP BY g.point, g.x ORDER BY g.point
"""

AVG_COST_BY_ZONE_SQL = """
SELECT zone, avg(transport_cost) AS avg_cost FROM analysis_records
GROUP BY zone ORDER BY avg_cost DESC, zone
"""

DISTANCE_TIME_POINTS_SQL = """
SELECT delivery_id, distance_km, delivery_time_min, zone FROM analysis_records
WHERE distance_km IS NOT NULL AND delivery_time_min IS NOT NULL
"""

COST_BOX_STATS_SQL = """
WITH q AS (
  SELECT zone, quantile_cont(transport_cost, 0.25) AS q1, quantile_cont(transport_cost, 0.5) AS median,
         quantile_cont(transport_cost, 0.75) AS q3
  FROM analysis_records WHERE zone IS NOT NULL AND transport_cost IS NOT NULL GROUP BY zone),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.zone, CAST(row_number() OVER (ORDER BY f.median, f.zone) AS INTEGER) AS position,
       count(*) AS n, any_value(f.q1) AS q1, any_value(f.median) AS median, any_value(f.q3) AS q3,
       min(CASE WHEN a.transport_cost >= f.lf THEN a.transport_cost END) AS whisker_low,
       max(CASE WHEN a.transport_cost <= f.uf THEN a.transport_cost END) AS whisker_high,
       count(*) FILTER (WHERE a.transport_cost < f.lf OR a.transport_cost > f.uf) AS outliers
FROM analysis_records a JOIN f ON a.zone = f.zone
GROUP BY f.zone, f.median ORDER BY position
"""

MEASURE_ZSCORES_SQL = """
WITH m AS (SELECT avg(distance_km) AS md, stddev_pop(distance_km) AS sdd,
                  avg(delivery_time_min) AS mt, stddev_pop(delivery_time_min) AS sdt,
                  avg(transport_cost) AS mc, stddev_pop(transport_cost) AS sdc FROM analysis_records)
SELECT delivery_id,
       CASE WHEN distance_km IS NULL THEN NULL WHEN sdd = 0 THEN 0.0 ELSE (distance_km - md) / sdd END
         AS distance_km_z,
       CASE WHEN delivery_time_min IS NULL THEN NULL WHEN sdt = 0 THEN 0.0
            ELSE (delivery_time_min - mt) / sdt END AS delivery_time_min_z,
       CASE WHEN transport_cost IS NULL THEN NULL WHEN sdc = 0 THEN 0.0
            ELSE (transport_cost - mc) / sdc END AS transport_cost_z
FROM analysis_records, m
"""

MEAN_DELIVERY_TIME_BY_ZONE_SQL = """
SELECT zone, avg(delivery_time_min) AS mean_delivery_time_min FROM analysis_records GROUP BY zone
"""

# The normal equations of each zone, solved by Cramer's rule.
RATE_CARD_FIT_SQL = """
WITH filled AS (
  SELECT zone, transport_cost AS cost, distance_km AS km, coalesce(package_weight_kg,
         (SELECT quantile_cont(package_weight_kg, 0.5) FROM analysis_records)) AS kg
  FROM analysis_records),
sums AS (
  SELECT zone, count(*) AS n, avg(cost) AS mean_cost, avg(km) AS mean_km, avg(kg) AS mean_kg, var_pop(cost) AS cc,
         var_pop(km) AS xx, var_pop(kg) AS yy, covar_pop(km, kg) AS xy, covar_pop(km, cost) AS xc, covar_pop(kg, cost) AS yc
  FROM filled GROUP BY zone),
slopes AS (
  SELECT *, CASE WHEN n >= 3 AND xx * yy - xy * xy > 1e-12 * xx * yy THEN (xc * yy - yc * xy) / (xx * yy - xy * xy) END AS per_km,
            CASE WHEN n >= 3 AND xx * yy - xy * xy > 1e-12 * xx * yy THEN (yc * xx - xc * xy) / (xx * yy - xy * xy) END AS per_kg
  FROM sums)
SELECT zone, n, mean_cost - per_km * mean_km - per_kg * mean_kg AS fixed_cost, per_km AS cost_per_km, per_kg AS cost_per_kg,
       CASE WHEN cc > 0 THEN least(1.0, greatest(0.0, (per_km * xc + per_kg * yc) / cc)) END AS r2
FROM slopes
"""

SCATTER_SAMPLE_SIZES_SQL = """
SELECT zone, least(500, count(*)) AS points FROM analysis_records
WHERE distance_km IS NOT NULL AND delivery_time_min IS NOT NULL GROUP BY zone
"""

ANALYSIS_EXTRACT_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE}
SELECT delivery_id, CAST(dispatch_time AS DATE) AS date, zone_id AS zone, distance_km, round_even(duration_min * 10, 0) / 10 AS delivery_time_min,
       package_weight_kg, shipment_volume, transport_cost, first_attempt_success
FROM cleaned WHERE NOT is_outlier AND distance_km IS NOT NULL AND zone_id IN (SELECT zone_id FROM zones)
"""

# Each value meets the 30 bins of its range and belongs to the last whose lower edge it reaches.
DISTANCE_TIME_GRID_SQL = """
WITH ends AS (SELECT min(distance_km) AS x0, max(distance_km) AS x1, min(delivery_time_min) AS y0, max(delivery_time_min) AS y1 FROM analysis_records),
wide AS (SELECT CASE WHEN x0 = x1 THEN x0 - 0.5 ELSE x0 END AS x0, CASE WHEN x0 = x1 THEN x1 + 0.5 ELSE x1 END AS x1,
                CASE WHEN y0 = y1 THEN y0 - 0.5 ELSE y0 END AS y0, CASE WHEN y0 = y1 THEN y1 + 0.5 ELSE y1 END AS y1 FROM ends),
edges AS (SELECT CAST(b AS INTEGER) AS bin, x0 + b * ((x1 - x0) / 30.0) AS x, y0 + b * ((y1 - y0) / 30.0) AS y FROM wide, range(30) t(b)),
placed AS (SELECT zone, (SELECT max(bin) FROM edges WHERE x <= distance_km) AS distance_bin,
                  (SELECT max(bin) FROM edges WHERE y <= delivery_time_min) AS time_bin FROM analysis_records)
SELECT p.zone, p.distance_bin, p.time_bin, ex.x AS distance_start, ey.y AS time_start, count(*) AS deliveries
FROM placed p JOIN edges ex ON ex.bin = p.distance_bin JOIN edges ey ON ey.bin = p.time_bin GROUP BY ALL
"""
