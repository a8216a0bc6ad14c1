"""Structured Streaming jobs over the delivery feed.

The feed arrives as Parquet files in a landing folder, in arrival
(``received_at``) order. Every job declares the source schema, keeps its
progress in a checkpoint folder and writes idempotently, so a stopped job
restarts without losing or repeating rows.

Replays (records delivered twice, identical in every column) are removed by
comparing each micro-batch with the records already landed for the same arrival
dates: a replay carries its original arrival time. No record is dropped for
being late, in whatever order files arrive, and there is no growing state.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow import schemas
from parcelflow.functions.columns import day_start, duration_minutes, instant_as_ntz, ntz_as_instant, strip_white_space
from parcelflow.operators.cleaning import keep_latest
from parcelflow.operators.joins import broadcast_if_small
from parcelflow.sources.tables import nan_to_null, read_declared


def feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream with the declared 16-column schema."""
    stream = (spark.readStream.schema(schemas.RAW_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    return nan_to_null(stream)


def land_new_records(batch: DataFrame, epoch_id: int, landing_dir: str) -> DataFrame:
    """Write the records of ``batch`` that haven't landed yet, and return them.

    They go to a folder of their own micro-batch, which a repeated micro-batch
    overwrites. Only landed records of the batch's arrival dates are read.
    """
    spark, key = batch.sparkSession, ["record_seq", "received_at"]
    new = batch.select(schemas.RAW_NAMES).dropDuplicates(key).withColumn("arrival_date", F.to_date("received_at"))
    try:
        landed = spark.read.parquet(landing_dir).where(F.col("epoch") != epoch_id)
    except AnalysisException:  # nothing has landed yet
        landed = None
    if landed is not None:
        # Read from the batch itself, so that its records are compared with each other only once.
        dates = [r[0] for r in batch.select(F.to_date("received_at")).distinct().collect()]
        new = new.join(landed.where(F.col("arrival_date").isin(dates)).select(key), key, "left_anti")
    folder = f"{landing_dir}/epoch={int(epoch_id)}"
    new.select(*schemas.RAW_NAMES, "arrival_date").write.mode("overwrite").partitionBy("arrival_date").parquet(folder)
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(folder).select(schemas.RAW_NAMES)


def standardized_zone(stream: DataFrame, aliases: DataFrame, label: str = "zone_id",
                      out: str = "zone") -> DataFrame:
    """Trimmed label with aliases replaced, via a stream-static join against
    the alias table (broadcast after its size is checked)."""
    mapping = broadcast_if_small(aliases.select(F.col("alias").alias("_alias"),
                                                F.col("zone_id").alias("_canonical")))
    stripped = stream.withColumn("_stripped", strip_white_space(label))
    joined = stripped.join(mapping, F.col("_stripped") == F.col("_alias"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col("_stripped"))).drop(
        "_stripped", "_alias", "_canonical")


def run_available(query: StreamingQuery) -> None:
    """Wait for an availableNow query to drain its input, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_ingest(spark: SparkSession, source_dir: str, landing_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int = 1) -> StreamingQuery:
    """Append every new record (replays dropped) to a Parquet landing table.

    A micro-batch that is repeated after a restart overwrites its own output.
    """
    def land(batch: DataFrame, epoch_id: int) -> None:
        land_new_records(batch, epoch_id, landing_dir)

    return (feed_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(land)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def hour_start(ts: str):
    """Start of the clock hour holding ``ts``, kept as TIMESTAMP_NTZ."""
    return F.timestamp_add("HOUR", F.hour(F.col(ts)), day_start(ts))


def hourly_zone_partials(batch: DataFrame) -> DataFrame:
    """Per (zone, hour window) counts of one micro-batch."""
    on_time = (F.col("promised_window_end").isNotNull()
               & (F.col("delivered_time") <= F.col("promised_window_end")))
    return (batch.where(F.col("delivered_time").isNotNull())
            .groupBy("zone", hour_start("delivered_time").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(on_time).alias("on_time"),
                 F.sum("transport_cost").alias("cost_total")))


def start_zone_hour_counts(spark: SparkSession, source_dir: str, aliases: DataFrame,
                           out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int = 1) -> StreamingQuery:
    """Running per-zone, per-hour record, on-time and cost totals.

    A micro-batch adds the totals of its own records, so its work doesn't grow with
    what came before; :func:`read_zone_hour_counts` sums them up. No record is dropped
    for being late, so the result equals the batch answer.
    """
    stream = feed_stream(spark, source_dir, max_files_per_trigger)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        new = land_new_records(batch, epoch_id, f"{out_dir}/records")
        write_epoch(hourly_zone_partials(standardized_zone(new, aliases)), epoch_id, f"{out_dir}/partials")

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_zone_hour_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals per zone and hour over all micro-batches so far."""
    partials = spark.read.parquet(f"{out_dir}/partials")
    return partials.groupBy("zone", "window_start").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("on_time").cast("long").alias("on_time"),
        F.sum("cost_total").alias("cost_total"))


def start_zone_hour_watermarked(spark: SparkSession, source_dir: str, aliases: DataFrame,
                                out_dir: str, checkpoint_dir: str, lateness: str = "2 hours",
                                max_files_per_trigger: int = 1) -> StreamingQuery:
    """Hourly per-zone counts finalised by an event-time watermark.

    A window is written once the watermark on ``delivered_time`` passes its
    end; records arriving later than ``lateness`` behind the newest delivery
    time are discarded. Replays are removed within the same watermark.
    """
    stream = feed_stream(spark, source_dir, max_files_per_trigger).where(
        F.col("delivered_time").isNotNull()).withColumn("_event", ntz_as_instant("delivered_time"))
    stream = (stream.withWatermark("_event", lateness)
              .dropDuplicates(["record_seq", "_event"]))
    stream = standardized_zone(stream, aliases)
    on_time = (F.col("promised_window_end").isNotNull()
               & (F.col("delivered_time") <= F.col("promised_window_end")))
    counts = (stream.groupBy("zone", F.window("_event", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum(on_time.cast("long")).alias("on_time"),
                   F.sum("transport_cost").alias("cost_total"))
              .select("zone", instant_as_ntz(F.col("w.start")).alias("window_start"),
                      "records", "on_time", "cost_total"))
    return (counts.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
            .outputMode("append").trigger(availableNow=True).start(out_dir))


def start_latest_delivery(spark: SparkSession, source_dir: str, target_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Merge each micro-batch into a table of the latest record per delivery,
    read by :func:`read_latest_delivery`."""
    def merge(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(keep_latest(batch).select(schemas.RAW_NAMES), epoch_id, target_dir)

    return (feed_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def write_epoch(rows: DataFrame, epoch_id: int, target_dir: str) -> None:
    """Write what a micro-batch adds to a table as a partition of its own, which
    the same micro-batch replaces when it is repeated after a restart."""
    rows.write.mode("overwrite").parquet(f"{target_dir}/epoch={int(epoch_id)}")


def read_latest_delivery(spark: SparkSession, target_dir: str) -> DataFrame:
    """The latest record per delivery over all micro-batches."""
    return keep_latest(read_declared(spark, target_dir, schemas.RAW_SCHEMA)).select(schemas.RAW_NAMES)


ALERT_COLUMNS = ["delivery_id", "record_seq", "van_id", "depot_id", "received_at", "minutes_late"]


def earliest_alerts(rows: DataFrame) -> DataFrame:
    """One alert per delivery: that of the record received first."""
    first = F.min_by(F.struct(*ALERT_COLUMNS[1:]), F.struct("received_at", "record_seq"))
    return rows.groupBy("delivery_id").agg(first.alias("first")).select("delivery_id", "first.*")


def start_promise_alerts(spark: SparkSession, source_dir: str, alert_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 1) -> StreamingQuery:
    """Record an alert for each delivery handed over after its promised window.

    A micro-batch adds its earliest breach per delivery. :func:`read_promise_alerts`
    keeps one of each delivery, so re-scans and replays raise no second alert,
    and an earlier breach that arrives late takes the place of a later one.
    """
    def alert(batch: DataFrame, epoch_id: int) -> None:
        late = batch.where("delivered_time > promised_window_end").withColumn(
            "minutes_late", duration_minutes("promised_window_end", "delivered_time"))
        write_epoch(earliest_alerts(late), epoch_id, alert_dir)

    return (feed_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(alert)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_promise_alerts(spark: SparkSession, alert_dir: str) -> DataFrame:
    """Every delivery's alert, from all micro-batches so far."""
    return earliest_alerts(spark.read.parquet(alert_dir))
