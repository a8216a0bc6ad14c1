"""Readers for the delivery tables with declared schemas.

Parquet is read with the declared schema. A missing column raises an error when
the table is opened, and a column of another type fails the read. Floating NaN values become SQL
NULL, so averages and counts skip them the way missing values should be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow import schemas
from parcelflow.session import table_path


def nan_to_null(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return df
    return df.withColumns({
        c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in doubles
    })


def require_columns(found: list[str], schema: T.StructType, path: str) -> None:
    """Raise an error if a declared column is not among those ``found``."""
    missing = [name for name in schema.names if name not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table at ``path`` with ``schema``; a missing path or
    column raises. Partition folders and other columns are left out."""
    require_columns(spark.read.parquet(path).columns, schema, path)
    return nan_to_null(spark.read.schema(schema).parquet(path).select(schema.names))


def read_delivery_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw scan feed: 16 declared columns, all rows kept as landed."""
    return read_declared(spark, path, schemas.RAW_SCHEMA)


def read_analysis_extract(spark: SparkSession, path: str) -> DataFrame:
    """The per-delivery analysis extract (nine columns)."""
    return read_declared(spark, path, schemas.ANALYSIS_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone dimension: base distance and congestion per canonical zone."""
    return read_declared(spark, path, schemas.ZONES_SCHEMA)


def read_zone_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Known zone label abbreviations and the canonical zone they stand for."""
    return read_declared(spark, path, schemas.ALIASES_SCHEMA)


class DeliveryTables:
    """The four tables of a data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def feed(self) -> DataFrame:
        return read_delivery_feed(self.spark, table_path(self.data_dir, "delivery_records"))

    def analysis(self) -> DataFrame:
        return read_analysis_extract(self.spark, table_path(self.data_dir, "analysis_records"))

    def zones(self) -> DataFrame:
        return read_zones(self.spark, table_path(self.data_dir, "zones"))

    def aliases(self) -> DataFrame:
        return read_zone_aliases(self.spark, table_path(self.data_dir, "zone_aliases"))
