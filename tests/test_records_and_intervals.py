"""Record checks, delivery versions and busy moments on small rows made for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from parcelflow.operators.intervals import busiest_moments
from parcelflow.plans import records
from parcelflow.sources.tables import DeliveryTables

DAY = datetime.datetime(2026, 5, 4)


def at(hours: float) -> datetime.datetime:
    return DAY + datetime.timedelta(hours=hours)


def busy(spark, rows):
    found = busiest_moments(spark.createDataFrame(rows, "depot string, van string, s timestamp_ntz, e timestamp_ntz"), "depot", "van", "s", "e")
    return sorted((r.depot, r.date.day, r.peak, r.peak_start, round(r.peak_minutes, 6)) for r in found.collect())


def test_vans_that_touch_dont_overlap(spark):
    assert busy(spark, [("A", "v", at(8), at(9)), ("A", "w", at(9), at(10))]) == [("A", 4, 1, at(8), 120)]


def test_one_van_counts_once_and_spells_add_up(spark):
    rows = [("A", "v", at(8), at(9)), ("A", "v", at(8.5), at(10)), ("A", "w", at(8.25), at(8.5)), ("A", "x", at(9.5), at(9.75)),
            ("B", "v", at(8), at(8.5)), ("B", None, at(8), at(9)), ("B", "w", at(9), at(9)), ("B", "w", None, at(9))]
    assert busy(spark, rows) == [("A", 4, 2, at(8.25), 30), ("B", 4, 1, at(8), 30)]


def test_midnight_and_whole_days(spark):
    assert busy(spark, [("A", "v", at(23), at(49))]) == [("A", 4, 1, at(23), 60), ("A", 5, 1, at(24), 1440), ("A", 6, 1, at(48), 60)]
    assert busy(spark, [("A", "v", at(23), at(24))]) == [("A", 4, 1, at(23), 60)]
    assert busy(spark, []) == []


def test_every_record_is_accepted_or_quarantined(spark, odd_dir):
    t = DeliveryTables(spark, odd_dir)
    path = records.work_path(spark, "checked_feed")
    checked = records.check_feed(t.feed(), t.aliases(), t.zones(), path)
    assert checked.count() == checked.select("record_seq").distinct().count() == t.feed().select("record_seq").distinct().count()
    assert checked.where(F.col("accepted") != (F.size("broken") == 0)).count() == 0
    assert records.check_feed(t.feed().limit(0), t.aliases(), t.zones(), path + "-empty").count() == 0


def test_a_value_that_changes_back_gives_three_versions(spark, small_dir, tmp_path):
    row = DeliveryTables(spark, small_dir).feed().where("delivered_time is not null").limit(1)
    steps = [(1, 1, "DEPOT-A"), (2, 2, "DEPOT-B"), (3, 3, "DEPOT-B"), (4, 4, None), (5, 4, "DEPOT-A"), (5, 4, "DEPOT-A")]
    copies = [row.withColumns({"record_seq": F.lit(seq).cast("long"), "received_at": F.lit(at(hour)), "depot_id": F.lit(depot).cast("string")})
              for seq, hour, depot in steps]
    feed = copies[0]
    for copy in copies[1:]:
        feed = feed.union(copy)
    feed.write.parquet(f"{tmp_path}/delivery_records.parquet")
    found = sorted(records.delivery_history(spark, str(tmp_path)).select("version", "depot_id", "valid_from", "valid_to", "record_seq").collect())
    assert [tuple(r) for r in found] == [(1, "DEPOT-A", at(1), at(2), 1), (2, "DEPOT-B", at(2), at(4), 2), (3, "DEPOT-A", at(4), None, 5)]
