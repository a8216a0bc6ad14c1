"""Declared schemas of the delivery tables. Every field is nullable."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = [
    ("delivery_id", T.StringType()),
    ("record_seq", T.LongType()),
    ("van_id", T.StringType()),
    ("depot_id", T.StringType()),
    ("zone_id", T.StringType()),
    ("dispatch_time", T.TimestampNTZType()),
    ("delivered_time", T.TimestampNTZType()),
    ("promised_window_start", T.TimestampNTZType()),
    ("promised_window_end", T.TimestampNTZType()),
    ("distance_km", T.DoubleType()),
    ("package_weight_kg", T.DoubleType()),
    ("shipment_volume", T.LongType()),
    ("transport_cost", T.DoubleType()),
    ("first_attempt_success", T.BooleanType()),
    ("delivery_outcome", T.StringType()),
    ("received_at", T.TimestampNTZType()),
]

DERIVED_COLUMNS = [
    ("duration_min", T.DoubleType()),
    ("dispatch_hour_bucket", T.IntegerType()),
    ("is_outlier", T.BooleanType()),
]

ANALYSIS_COLUMNS = [
    ("delivery_id", T.StringType()),
    ("date", T.DateType()),
    ("zone", T.StringType()),
    ("distance_km", T.DoubleType()),
    ("delivery_time_min", T.DoubleType()),
    ("package_weight_kg", T.DoubleType()),
    ("shipment_volume", T.LongType()),
    ("transport_cost", T.DoubleType()),
    ("first_attempt_success", T.BooleanType()),
]

ZONE_COLUMNS = [
    ("zone_id", T.StringType()),
    ("base_distance_km", T.DoubleType()),
    ("congestion", T.DoubleType()),
]

ALIAS_COLUMNS = [
    ("alias", T.StringType()),
    ("zone_id", T.StringType()),
]


def struct(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


RAW_SCHEMA = struct(RAW_COLUMNS)
CLEANED_SCHEMA = struct(RAW_COLUMNS + DERIVED_COLUMNS)
ANALYSIS_SCHEMA = struct(ANALYSIS_COLUMNS)
ZONES_SCHEMA = struct(ZONE_COLUMNS)
ALIASES_SCHEMA = struct(ALIAS_COLUMNS)

RAW_NAMES = [name for name, _ in RAW_COLUMNS]
CLEANED_NAMES = [name for name, _ in RAW_COLUMNS + DERIVED_COLUMNS]
ANALYSIS_NAMES = [name for name, _ in ANALYSIS_COLUMNS]

# The five numeric measures of the analysis extract, in report order.
ANALYSIS_MEASURES = ["distance_km", "delivery_time_min", "package_weight_kg",
                     "shipment_volume", "transport_cost"]
