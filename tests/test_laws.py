"""Laws the queries without a fixed answer must satisfy: exact sample sizes,
independence from partitioning, conservation of rows, optimal routes (by
brute force), k-means fixed points, model quality and restart safety."""

from __future__ import annotations

import datetime
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from parcelflow import schemas
from parcelflow.plans import (analysis, cleaning, exploration, incremental, modelling,
                              )
from parcelflow.session import work_path
from parcelflow.sources.tables import DeliveryTables

from helpers import duck


def test_split_is_exact_and_repeatable(spark, small_dir):
    split = modelling.eta_train_test_split(spark, small_dir).toPandas()
    again = modelling.eta_train_test_split(spark, small_dir).toPandas()
    assert split.is_test.sum() == math.ceil(0.2 * len(split))
    assert sorted(split[split.is_test].record_seq) == sorted(again[again.is_test].record_seq)


def test_cleaning_audit_conserves_rows(spark, odd_dir):
    audit = {r["metric"]: r["value"] for r in cleaning.cleaning_audit(spark, odd_dir).collect()}
    assert audit["rows_in"] == audit["dropped_missing_promise"] + audit["duplicates_removed"] + audit["rows_out"]
    assert audit["labels_after"] <= audit["labels_before"]


def test_cleaning_audit_shows_a_lost_row(spark, odd_dir):
    run = cleaning.cleaning_run(spark, odd_dir)
    run.cleaned = run.cleaned.limit(run.cleaned.count() - 1)
    audit = {r["metric"]: r["value"] for r in run.audit().collect()}
    assert audit["rows_in"] == audit["dropped_missing_promise"] + audit["duplicates_removed"] + audit["rows_out"] + 1


def _assert_kmeans_laws(points: np.ndarray, labels: np.ndarray, k: int):
    assert len(set(labels)) == min(k, len(np.unique(points, axis=0)))
    means = {c: points[labels == c].mean(axis=0) for c in set(labels)}
    for p, c in zip(points, labels):
        own = np.linalg.norm(p - means[c])
        assert all(own <= np.linalg.norm(p - m) + 1e-9 for m in means.values())


def test_zone_clusters_laws(spark, small_dir):
    out = modelling.zone_clusters(spark, small_dir).toPandas()
    feats = out[modelling.FEATURES].astype(float).to_numpy()
    std = feats.std(axis=0)
    z = np.where(std > 0, (feats - feats.mean(axis=0)) / np.where(std > 0, std, 1), 0.0)
    _assert_kmeans_laws(z, out.cluster.to_numpy(), 3)


def test_van_clusters_laws(spark, small_dir):
    out = modelling.van_clusters(spark, small_dir).toPandas()
    feats = out[["deliveries", "avg_duration", "failed_attempt_rate"]].astype(float).to_numpy()
    std = feats.std(axis=0)
    z = np.where(std > 0, (feats - feats.mean(axis=0)) / np.where(std > 0, std, 1), 0.0)
    _assert_kmeans_laws(z, out.cluster.to_numpy(), 3)


def test_eta_model_beats_mean_and_importances_sum_to_one(spark, small_dir):
    err = modelling.eta_mean_absolute_error(spark, small_dir).first()
    n = modelling.eta_train_test_split(spark, small_dir).count()
    assert err["n_test"] == math.ceil(0.2 * n)
    assert err["mae"] < err["baseline_mae"]
    imp = modelling.eta_feature_importances(spark, small_dir).toPandas()
    assert set(imp.feature) == set(modelling.ETA_FEATURES)
    assert abs(imp.importance.sum() - 1.0) <= 0.002 and imp.importance.between(0, 1).all()


def test_model_is_fitted_again_when_the_feed_changes(spark, small_dir):
    folder = work_path(spark, "changing_feed")
    feed = DeliveryTables(spark, small_dir).feed()
    feed.write.parquet(f"{folder}/delivery_records.parquet")
    before = modelling._feed_version(spark, folder)
    assert before == modelling._feed_version(spark, folder)
    feed.limit(5).write.mode("append").parquet(f"{folder}/delivery_records.parquet")
    assert before != modelling._feed_version(spark, folder)


def test_approx_median_within_tolerance(spark, small_dir):
    approx = {r["zone"]: r for r in analysis.approx_median_cost_by_zone(spark, small_dir).collect()}
    exact = duck("SELECT zone, count(*) AS n, quantile_cont(transport_cost, 0.5) AS m, "
                 "list(transport_cost ORDER BY transport_cost) AS v FROM analysis_records GROUP BY zone",
                 small_dir)
    for _, row in exact.iterrows():
        got = approx[row.zone]
        assert got["n"] == row.n
        values = list(row.v)
        rank_ok = any(abs(i - (row.n - 1) * 0.5) <= 0.001 * row.n + 1 for i, x in enumerate(values)
                      if x == got["median_cost"])
        assert rank_ok or abs(got["median_cost"] - row.m) <= 0.01 * abs(row.m)


def test_approx_fences_within_tolerance(spark, small_dir):
    approx = {(r["zone_id"], r["dispatch_hour_bucket"]): r
              for r in cleaning.approx_outlier_fences(spark, small_dir).collect()}
    exact = {(r["zone_id"], r["dispatch_hour_bucket"]): r
             for r in cleaning.attach_group_quantiles(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a["n"] == e["n"]
        for q in ("q1", "q3"):
            if e[q] is not None:
                assert abs(a[q] - e[q]) <= 0.01 * abs(e[q])


def test_approx_active_vans_within_five_percent(spark, odd_dir):
    got = {r["date"]: r for r in exploration.approx_active_vans_by_day(spark, odd_dir).collect()}
    exact = duck("SELECT CAST(dispatch_time AS DATE) AS d, count(DISTINCT van_id) AS v, count(*) AS n "
                 "FROM delivery_records WHERE van_id IS NOT NULL AND dispatch_time IS NOT NULL GROUP BY 1",
                 odd_dir)
    assert len(got) == len(exact)
    for _, row in exact.iterrows():
        g = got[row.d.date()]
        assert g["records"] == row.n and abs(g["active_vans_est"] - row.v) <= 0.05 * row.v


def test_daily_merge_takes_late_records_for_any_date(spark, small_dir):
    feed = DeliveryTables(spark, small_dir).feed()
    expected = sorted(map(tuple, cleaning.dedupe_keep_last(spark, small_dir).collect()))
    path, dates = work_path(spark, "test_merge"), feed.select(F.to_date("received_at")).distinct().count()
    late = F.pmod(F.xxhash64("record_seq"), F.lit(50)) == 0
    assert incremental.apply_daily_batches(feed.where(~late), path) == dates
    assert 0 < incremental.apply_daily_batches(feed, path) < dates
    assert sorted(map(tuple, incremental.latest_records(spark, path).collect())) == expected
    assert incremental.apply_daily_batches(feed, path) == 0


def test_daily_merge_resumes_after_a_stop(spark, small_dir):
    feed = DeliveryTables(spark, small_dir).feed()
    expected = sorted(map(tuple, cleaning.dedupe_keep_last(spark, small_dir).collect()))
    half = feed.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    path = work_path(spark, "test_stop")
    incremental.apply_daily_batches(feed.where(F.col("received_at") > F.lit(half)), path)  # later dates first
    # A stop after the batches were written, but before they were recorded.
    unrecorded = work_path(spark, "test_stop")
    spark.read.parquet(f"{path}/batches").write.partitionBy("arrival_date").parquet(f"{unrecorded}/batches")
    for target in (path, unrecorded):
        incremental.apply_daily_batches(feed, target)
        assert sorted(map(tuple, incremental.latest_records(spark, target).collect())) == expected


def test_csv_round_trip_keeps_padded_labels(spark, odd_dir):
    back = cleaning.cleaned_csv_round_trip(spark, odd_dir)
    cleaned = cleaning.cleaned_deliveries(spark, odd_dir)
    # An empty string may come back as null; everything else must be identical.
    strings = [f.name for f in cleaned.schema.fields if f.dataType.simpleString() == "string"]
    cleaned = cleaned.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in strings})
    diff = cleaned.select(schemas.CLEANED_NAMES).exceptAll(back.select(schemas.CLEANED_NAMES))
    assert diff.count() == 0 and back.count() == cleaned.count()


def test_cleaning_job_writes_reports_and_audit(spark, small_dir):
    paths = cleaning.run_cleaning_job(spark, small_dir, work_path(spark, "test_cleaning_job"))
    cleaned = spark.read.parquet(paths["cleaned"])
    report = {(r["stage"], r["metric"], r["column_name"]): r["value"]
              for r in spark.read.parquet(paths["quality"]).collect()}
    audit = {r["metric"]: r["value"] for r in spark.read.parquet(paths["audit"]).collect()}
    assert report[("after", "rows", "*")] == cleaned.count() == audit["rows_out"]
    assert report[("before", "rows", "*")] == audit["rows_in"]
    assert report[("after", "outliers", "is_outlier")] == audit["outliers_flagged"]
    assert audit == {r["metric"]: r["value"] for r in cleaning.cleaning_audit(spark, small_dir).collect()}


def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    from helpers import same_rows
    from parcelflow.plans import kpis
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        for fn, sql in [(kpis.depot_week_kpis, kpis.DEPOT_WEEK_KPIS_SQL),
                        (exploration.promised_window_check, exploration.PROMISED_WINDOW_CHECK_SQL)]:
            assert same_rows(fn(spark, odd_dir).toPandas(), duck(sql, odd_dir), 1e-7) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
