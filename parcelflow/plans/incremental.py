"""Daily incremental merge of the feed into a table of the latest record per delivery.

Each calendar date of ``received_at`` is one batch and one partition of a Parquet
table. It holds the latest record per delivery within the batch; readers keep the
latest over all partitions. A second table records the batches applied, each with
the number and a checksum of its records. A date is applied again, replacing its
partition, when these have changed. So records that land late for any date arrive,
a run that stopped part way is resumed, and the order of batches doesn't matter.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.operators.cleaning import keep_latest
from parcelflow.session import saved, work_path
from parcelflow.sources.tables import DeliveryTables, read_declared


def apply_daily_batches(feed: DataFrame, path: str) -> int:
    """Merge every arrival date of ``feed`` that is new or has changed into the
    table at ``path``; returns the number of dates applied.

    Only two columns are read to find these dates. Their records are then merged
    in one job, however many dates have piled up. Records without an arrival time
    belong to no batch.
    """
    dated = feed.where("received_at is not null").withColumn("arrival_date", F.to_date("received_at"))
    batches = dated.groupBy("arrival_date").agg(
        F.count("*").alias("records"), F.sum(F.xxhash64("record_seq", "received_at").cast("decimal(38,0)")).alias("checksum"))
    try:
        applied = feed.sparkSession.read.parquet(f"{path}/applied").select(batches.columns)
        batches = batches.exceptAll(applied.select([F.col(f.name).cast(f.dataType) for f in batches.schema]))
    except AnalysisException:  # nothing has been applied yet
        pass
    pending = saved(batches)
    days = [row["arrival_date"] for row in pending.select("arrival_date").collect()]
    if not days:
        return 0
    changed = dated.where(arrival_between(min(days), max(days)) & F.col("arrival_date").isin(days))
    # Dealt out by date first, so that a date's rows share few files. The latest record per
    # delivery and date is then found in place: no task sorts all that it reads of the feed.
    dealt = changed.repartitionByRange("arrival_date", "delivery_id")
    _replace_dates(keep_latest(dealt, ["arrival_date", "delivery_id"]), f"{path}/batches")
    # Written last: a date without this record is simply applied again.
    _replace_dates(pending, f"{path}/applied")
    return len(days)


def _replace_dates(rows: DataFrame, path: str) -> None:
    """Write ``rows``, replacing the partitions of their arrival dates only."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date").parquet(path)


def latest_records(spark: SparkSession, path: str) -> DataFrame:
    """The latest record per delivery over all batches in the table at ``path``."""
    return keep_latest(read_declared(spark, f"{path}/batches", schemas.RAW_SCHEMA)).select(schemas.RAW_NAMES)


def arrival_between(first: datetime.date, last: datetime.date, ts: str = "received_at") -> Column:
    """Rows that arrived from ``first`` through ``last`` (whole days): a
    half-open range on the raw timestamp that Parquet scans can use to skip
    row groups."""
    start = f"{first.isoformat()} 00:00:00"
    end = f"{(last + datetime.timedelta(days=1)).isoformat()} 00:00:00"
    return ((F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
            & (F.col(ts) < F.lit(end).cast("timestamp_ntz")))


def arrival_range(day: datetime.date, ts: str = "received_at") -> Column:
    """Rows that arrived on ``day``."""
    return arrival_between(day, day, ts)


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every daily batch of the feed to a new table and return its latest
    records, one per delivery id."""
    path = work_path(spark, "latest_per_delivery")
    apply_daily_batches(DeliveryTables(spark, data_dir).feed(), path)
    return latest_records(spark, path)


INCREMENTAL_CLEAN_MERGE_SQL = f"""
SELECT {", ".join(schemas.RAW_NAMES)} FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id
           ORDER BY delivered_time DESC NULLS FIRST, record_seq DESC) AS _rn
  FROM delivery_records) WHERE _rn = 1
"""
