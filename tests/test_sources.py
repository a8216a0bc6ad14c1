"""Reading declared tables from Parquet and from ordinary CSV."""

from __future__ import annotations

import datetime as dt

import pytest

from parcelflow import schemas
from parcelflow.plans import analysis
from parcelflow.sources.csv_io import read_csv_declared
from parcelflow.sources.tables import read_declared, table_path

FEED = schemas.struct([("delivery_id", schemas.T.StringType()), ("dispatch_time", schemas.T.TimestampNTZType())])


def test_csv_times_with_and_without_fractions_in_any_column_order(spark, tmp_path):
    # Made-up rows for the test.
    (tmp_path / "feed.csv").write_text(
        "dispatch_time,note,delivery_id\n2026-05-04 08:12:00,x,a\n2026-05-04 08:12:00.250000,y,b\n,z,c\n")
    rows = {r["delivery_id"]: r["dispatch_time"] for r in read_csv_declared(spark, str(tmp_path / "feed.csv"), FEED).collect()}
    assert rows == {"a": dt.datetime(2026, 5, 4, 8, 12), "b": dt.datetime(2026, 5, 4, 8, 12, 0, 250000), "c": None}


def test_missing_column_raises(spark, small_dir, tmp_path):
    feed = spark.read.parquet(table_path(small_dir, "delivery_records")).drop("van_id")
    feed.write.parquet(str(tmp_path / "feed"))
    with pytest.raises(ValueError, match="van_id"):
        read_declared(spark, str(tmp_path / "feed"), schemas.RAW_SCHEMA)
    (tmp_path / "feed.csv").write_text("delivery_id\na\n")
    with pytest.raises(ValueError, match="dispatch_time"):
        read_csv_declared(spark, str(tmp_path / "feed.csv"), FEED)


def test_statistics_file_has_its_header_and_five_rows(spark, small_dir, tmp_path):
    path = tmp_path / "summary"
    analysis.write_summary_csv(analysis.summary_table(analysis.filled_extract(spark, small_dir)), str(path))
    (part,) = path.glob("part-*.csv")
    header, *rows = part.read_text().splitlines()
    assert header.replace('"', "").split(",") == analysis.SUMMARY_HEADER
    assert [row.split(",")[0].strip('"') for row in rows] == analysis.MEASURES


def test_csv_files_with_headers_of_their_own(spark, tmp_path):
    (tmp_path / "a.csv").write_text('delivery_id,zone_id,dispatch_time,ok\na,"N, 1\n",2026-05-04 10:00:00.123456789,True\nb,NA,,False\n')
    (tmp_path / "b c.csv").write_text('ok,more,zone_id,delivery_id,dispatch_time\nTrue,x, b ,zone,2026-05-04 10:00:00.5\n')
    (tmp_path / "empty.csv").write_text("")
    schema = schemas.T.StructType([*FEED, *schemas.struct([("zone_id", schemas.T.StringType()), ("ok", schemas.T.BooleanType())])])
    rows = {r.delivery_id: r for r in read_csv_declared(spark, str(tmp_path), schema).collect()}
    assert {k: (r.zone_id, r.ok) for k, r in rows.items()} == {"a": ("N, 1\n", True), "b": ("NA", False), "zone": (" b ", True)}
    assert [rows[k].dispatch_time and rows[k].dispatch_time.microsecond for k in ("a", "b", "zone")] == [123456, None, 500000]
    (tmp_path / "c.csv").write_text("delivery_id,zone_id,dispatch_time,ok\nc,d,10 o'clock,True\n")
    with pytest.raises(Exception, match="MALFORMED|CAST|parse"):
        read_csv_declared(spark, str(tmp_path), schema).collect()
    (tmp_path / "c.csv").write_text("delivery_id,zone_id,ok\nc,d,True\n")
    with pytest.raises(ValueError, match="c.csv has no column dispatch_time"):
        read_csv_declared(spark, str(tmp_path), schema)
