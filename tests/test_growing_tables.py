"""Work that must not grow faster than the tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.operators.models import fit_gbt, predict
from parcelflow.plans import cleaning, incremental, modelling
from parcelflow.session import saved, work_path
from parcelflow.sources.csv_io import write_csv
from parcelflow.sources.tables import DeliveryTables
from test_plans import plan_of


def test_trees_grow_from_groups_as_from_all_rows(spark, monkeypatch):
    pick = random.Random(1)
    rows = [(pick.randrange(100) / 10, pick.randrange(5)) for _ in range(3000)]
    train = spark.createDataFrame([(x, h, 3 * x + h * h + pick.random()) for x, h in rows], "x double, h int, y double")
    assembler = VectorAssembler(inputCols=["x", "h"], outputCol="_features")
    plain = GBTRegressor(featuresCol="_features", labelCol="y", maxIter=5, maxDepth=4, stepSize=0.1, maxBins=64, seed=42).fit(assembler.transform(train))
    fitted, fit = [], GBTRegressor.fit
    monkeypatch.setattr(GBTRegressor, "fit", lambda self, df: fitted.append(df.count()) or fit(self, df))
    model = fit_gbt(train, ["x", "h"], "y", max_iter=5)
    assert fitted[0] <= 64 * 5
    # Values between those of the training rows, too.
    asked = spark.range(400).select((F.col("id") / 40).alias("x"), (F.col("id") % 5).cast("int").alias("h"))
    expected = {(r.x, r.h): r.prediction for r in plain.transform(assembler.transform(asked)).collect()}
    found = predict(model, asked).collect()
    assert len(found) == 400
    assert all(r.prediction == pytest.approx(expected[r.x, r.h], rel=1e-9) for r in found)


def test_zone_codes_reach_the_rows_without_a_shuffle_by_label(spark, small_dir):
    plan = plan_of(modelling.modelling_rows(DeliveryTables(spark, small_dir).feed()))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_split_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(number):
        read.add(1)
        return (number % 400,)  # the first 100 keys come twice

    rows = spark.createDataFrame(spark.sparkContext.range(500).map(seen), "record_seq long")
    assert modelling.split_rows(rows).groupBy("is_test").count().orderBy("is_test").collect() == [(False, 400), (True, 100)]
    assert read.value == 500


def test_forecast_rows_are_not_shuffled_by_label(spark, small_dir):
    assert "SortMergeJoin" not in plan_of(modelling.late_delivery_forecast(spark, small_dir, max_iter=1))


def test_steps_read_only_the_columns_they_use_of_a_saved_table(spark):
    copy = saved(spark.range(10).selectExpr("id", "id * 2 as twice"))
    assert "ReadSchema: struct<twice:bigint>" in plan_of(copy.select("twice"))
    assert sorted(r.twice for r in copy.collect()) == list(range(0, 20, 2))


def test_a_large_csv_table_has_many_files(spark):
    path = work_path(spark, "many_rows")
    write_csv(spark.range(0, 1_100_000, 1, 1), path)
    assert len(list(Path(urlparse(path).path).glob("*.csv"))) == 3


def test_cleaned_csv_is_compressed(spark, small_dir):
    files = cleaning.cleaned_csv_round_trip(spark, small_dir).inputFiles()
    assert files and all(file.endswith(".csv.gz") for file in files)


def test_a_merge_shuffles_its_records_once(spark, monkeypatch):
    day = datetime.datetime(2026, 5, 4, 12)
    row = {f.name: None for f in schemas.RAW_SCHEMA} | {"delivery_id": "D1", "record_seq": 1, "received_at": day}
    written = {}
    monkeypatch.setattr(incremental, "_replace_dates", lambda rows, path: written.update({path.rsplit("/")[-1]: rows}))
    incremental.apply_daily_batches(spark.createDataFrame([row, row | {"record_seq": 2}], schemas.RAW_SCHEMA), work_path(spark, "merge"))
    assert plan_of(written["batches"]).split("\n\n")[0].count("Exchange") == 1
    assert [r.record_seq for r in written["batches"].collect()] == [2]
