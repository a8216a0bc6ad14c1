"""How many vans the depots need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators.intervals import busiest_moments
from parcelflow.plans.cleaning import CLEANED_DELIVERIES_CTE, latest_deliveries


def depot_peak_vans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most vans that each depot had on the road at one moment of each date."""
    busy = busiest_moments(latest_deliveries(spark, data_dir), "depot_id", "van_id", "dispatch_time", "delivered_time")
    return busy.withColumnRenamed("peak", "peak_vans")


# --- equivalent SQL (DuckDB) ---------------------------------------------

# Counts the vans on the road anew at each moment that any of them starts or ends.
DEPOT_PEAK_VANS_SQL = f"""
WITH {CLEANED_DELIVERIES_CTE},
trips AS (
  SELECT depot_id, van_id, dispatch_time, delivered_time,
         unnest(generate_series(date_trunc('day', dispatch_time),
                                date_trunc('day', delivered_time - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day
  FROM cleaned WHERE van_id IS NOT NULL AND delivered_time > dispatch_time),
cut AS (SELECT depot_id, van_id, day, greatest(dispatch_time, day) AS s, least(delivered_time, day + INTERVAL 1 DAY) AS e FROM trips),
moments AS (SELECT depot_id, day, s AS moment FROM cut UNION SELECT depot_id, day, e FROM cut),
spells AS (SELECT *, lead(moment) OVER (PARTITION BY depot_id, day ORDER BY moment) AS until FROM moments),
counted AS (SELECT p.depot_id, p.day, p.moment, p.until, count(DISTINCT c.van_id) AS vans
            FROM spells p JOIN cut c ON p.depot_id = c.depot_id AND p.day = c.day AND c.s <= p.moment AND c.e > p.moment
            GROUP BY ALL)
SELECT depot_id, CAST(day AS DATE) AS date, vans AS peak_vans, min(moment) AS peak_start,
       sum(epoch_us(until) - epoch_us(moment))::DOUBLE / 60000000.0 AS peak_minutes
FROM counted GROUP BY depot_id, day, vans
QUALIFY vans = max(vans) OVER (PARTITION BY depot_id, day)
"""
