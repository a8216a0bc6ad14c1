"""Streaming jobs survive a stop: a second run on the same checkpoint picks
up only the new files, and the final tables equal the batch answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.plans import cleaning
from parcelflow.session import work_path
from parcelflow.sources.tables import DeliveryTables, read_declared
from parcelflow.streaming import jobs


def _land_in_two_parts(spark, small_dir):
    """Split the feed by arrival time into an early and a late part, each
    written as its own files, so a stream can be stopped between them."""
    feed = DeliveryTables(spark, small_dir).feed()
    cut = feed.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early = feed.where(F.col("received_at") <= F.lit(cut))
    late = feed.where(F.col("received_at") > F.lit(cut))
    return feed, early, late


def test_ingest_resumes_without_loss_or_repeats(spark, small_dir):
    feed, early, late = _land_in_two_parts(spark, small_dir)
    src, landing, ckpt = (work_path(spark, n) for n in ("src", "landing", "ckpt"))
    early.coalesce(2).write.parquet(src)
    jobs.run_available(jobs.start_ingest(spark, src, landing, ckpt))
    first = read_declared(spark, landing, schemas.RAW_SCHEMA).count()
    late.coalesce(2).write.mode("append").parquet(src)
    jobs.run_available(jobs.start_ingest(spark, src, landing, ckpt))
    landed = read_declared(spark, landing, schemas.RAW_SCHEMA)
    assert first == early.distinct().count()
    assert landed.count() == feed.distinct().count()
    assert landed.exceptAll(feed.distinct()).count() == 0


def test_overlapping_files_land_every_record(spark, small_dir):
    feed = DeliveryTables(spark, small_dir).feed()
    src, landing, ckpt = (work_path(spark, n) for n in ("src", "landing", "ckpt"))
    feed.repartition(4, "record_seq").write.parquet(src)  # each file spans the whole period
    feed.limit(300).coalesce(1).write.mode("append").parquet(src)  # replays in a later micro-batch
    jobs.run_available(jobs.start_ingest(spark, src, landing, ckpt))
    landed = read_declared(spark, landing, schemas.RAW_SCHEMA)
    assert landed.count() == feed.distinct().count()
    assert feed.exceptAll(landed).count() == feed.count() - landed.count()


def test_latest_delivery_stream_equals_dedupe(spark, small_dir):
    _, early, late = _land_in_two_parts(spark, small_dir)
    src, target, ckpt = (work_path(spark, n) for n in ("src", "target", "ckpt"))
    early.write.parquet(src)
    jobs.run_available(jobs.start_latest_delivery(spark, src, target, ckpt))
    late.write.mode("append").parquet(src)
    jobs.run_available(jobs.start_latest_delivery(spark, src, target, ckpt))
    got = jobs.read_latest_delivery(spark, target)
    expected = cleaning.dedupe_keep_last(spark, small_dir)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_one_alert_per_late_delivery_after_a_restart(spark, small_dir):
    feed, early, late = _land_in_two_parts(spark, small_dir)
    breaches = feed.where("delivered_time > promised_window_end").select("delivery_id", "record_seq", "received_at").collect()
    expected = {}
    for row in sorted(breaches, key=lambda r: (r.received_at, r.record_seq)):
        expected.setdefault(row.delivery_id, row.record_seq)
    src, alerts, ckpt = (work_path(spark, n) for n in ("src", "alerts", "ckpt"))
    for part in (late, early, feed.limit(500)):  # earlier breaches and replays arrive last
        part.coalesce(2).write.mode("append").parquet(src)
        jobs.run_available(jobs.start_promise_alerts(spark, src, alerts, ckpt))
    found = jobs.read_promise_alerts(spark, alerts).collect()
    assert len(found) == len(expected) > 0
    assert {r.delivery_id: r.record_seq for r in found} == expected
    assert all(r.minutes_late > 0 for r in found)


def test_zone_hour_counts_equal_batch_answer(spark, small_dir):
    feed, early, late = _land_in_two_parts(spark, small_dir)
    aliases = DeliveryTables(spark, small_dir).aliases()
    src, out, ckpt = (work_path(spark, n) for n in ("src", "out", "ckpt"))
    early.write.parquet(src)
    jobs.run_available(jobs.start_zone_hour_counts(spark, src, aliases, out, ckpt))
    late.write.mode("append").parquet(src)
    jobs.run_available(jobs.start_zone_hour_counts(spark, src, aliases, out, ckpt))
    got = jobs.read_zone_hour_counts(spark, out)
    batch = jobs.hourly_zone_partials(
        jobs.standardized_zone(feed.distinct(), aliases)).select(
        "zone", "window_start", "records", "on_time", F.round("cost_total", 6).alias("cost_total"))
    got = got.select("zone", "window_start", "records", "on_time", F.round("cost_total", 6).alias("cost_total"))
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0


def test_watermarked_counts_never_exceed_batch_counts(spark, small_dir):
    feed = DeliveryTables(spark, small_dir).feed()
    aliases = DeliveryTables(spark, small_dir).aliases()
    src, out, ckpt = (work_path(spark, n) for n in ("src", "out", "ckpt"))
    feed.write.parquet(src)
    jobs.run_available(jobs.start_zone_hour_watermarked(spark, src, aliases, out, ckpt))
    got = spark.read.parquet(out)
    batch = jobs.hourly_zone_partials(jobs.standardized_zone(feed.distinct(), aliases))
    other = batch.select(F.col("zone").alias("z"), F.col("window_start").alias("w"),
                         F.col("records").alias("all"))
    joined = got.join(other, got["zone"].eqNullSafe(other["z"]) & (got["window_start"] == other["w"]))
    assert joined.count() == got.count()
    assert joined.where(F.col("records") > F.col("all")).count() == 0
