"""Edge cases of each operator on small hand-built tables, including odd rows
(null keys, null values, ties, constant columns)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelflow.functions.columns import (duration_minutes, outcome_from_flag, padded_id,
                                          round_half_even, strip_white_space)
from parcelflow.operators import charts, cleaning, quality, ranking, routing, stats
from parcelflow.operators.models import zscore
from parcelflow.operators.quantiles import approx_quantiles, exact_quantiles

T0 = dt.datetime(2026, 5, 4, 8, 0, 0)


def test_duplicate_ids_and_distinct_count_with_null_keys(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "id string")
    assert quality.duplicate_key_rows(df, "id").first()["duplicate_ids"] == 1
    assert quality.distinct_count(df, "id", "n").first()["n"] == 1


def test_forward_fill_never_crosses_vans_and_defaults(spark):
    rows = [("a", None, 1), ("a", "X", 2), ("a", None, 3), ("b", None, 4), (None, "Y", 5)]
    df = spark.createDataFrame(
        [(v, o, T0 + dt.timedelta(minutes=i), i) for v, o, i in rows],
        "van string, outcome string, ts timestamp_ntz, seq long")
    out = cleaning.forward_fill(df, "van", "ts", "seq", "outcome").orderBy("seq")
    assert [r["outcome"] for r in out.collect()] == ["UNKNOWN", "X", "X", "UNKNOWN", "UNKNOWN"]


@pytest.fixture
def many_partitions(spark):
    """Small tables keep all their shuffle partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("ts", [T0, None], ids=["one_minute", "no_times"])
def test_forward_fill_spreads_one_van_over_many_tasks(spark, many_partitions, ts):
    # Made-up scans of a single van, of which only the first has an outcome.
    df = spark.createDataFrame([("v", "A" if seq == 0 else None, ts, seq) for seq in range(4000)],
                               "van string, outcome string, ts timestamp_ntz, seq long")
    sizes = [r["count"] for r in cleaning.ordered_slices(df, "van", "ts", "seq").groupBy("_slice").count().collect()]
    assert len(sizes) >= 6 and max(sizes) < 1500
    assert cleaning.forward_fill(df, "van", "ts", "seq", "outcome").where("outcome = 'A'").count() == 4000


def test_forward_fill_carries_across_slices_and_null_times(spark, many_partitions):
    # Made-up vans, times and outcomes for the test, with many gaps.
    rng = np.random.default_rng(7)
    data = []
    for seq in range(400):
        van = ["v1", "v2", "v3", None][rng.integers(0, 4)]
        ts = None if rng.random() < 0.1 else T0 + dt.timedelta(minutes=int(rng.integers(0, 600)))
        outcome = None if rng.random() < 0.6 else ["A", "B", "C"][rng.integers(0, 3)]
        data.append((van, outcome, ts, seq))
    df = spark.createDataFrame(data, "van string, outcome string, ts timestamp_ntz, seq long")
    got = {r["seq"]: r["outcome"] for r in
           cleaning.forward_fill(df, "van", "ts", "seq", "outcome").collect()}
    # Brute force: sort each van's rows (null times last) and carry the last value.
    expected = {}
    by_van = {}
    for van, outcome, ts, seq in data:
        by_van.setdefault(van, []).append((ts is None, ts or T0, seq, outcome))
    for van, items in by_van.items():
        last = None
        for _, _, seq, outcome in sorted(items):
            if outcome is not None:
                last = outcome
            expected[seq] = "UNKNOWN" if van is None else (last or "UNKNOWN")
    assert got == expected


def test_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "w double")
    out = [r["w"] for r in cleaning.fill_with_median(df, "w").collect()]
    assert sorted(out) == [1.0, 2.0, 2.5, 3.0, 4.0]


def test_keep_latest_null_time_wins_and_ties_to_highest_seq(spark):
    rows = [(1, "a", 10), (2, "a", 20), (3, "b", 10), (4, "b", None), (5, "c", 10), (6, "c", 10)]
    df = spark.createDataFrame(
        [(s, i, None if t is None else T0 + dt.timedelta(minutes=t)) for s, i, t in rows],
        "record_seq long, delivery_id string, delivered_time timestamp_ntz")
    kept = sorted(r["record_seq"] for r in cleaning.keep_latest(df).collect())
    assert kept == [2, 4, 6]


@pytest.mark.parametrize("top,flagged", [(16.0, {None}), (17.0, {None, 17.0})])
def test_iqr_fences_inclusive_and_null_flagged(spark, top, flagged):
    vals = [10.0, 11.0, 12.0, 13.0, top, None]
    df = spark.createDataFrame([("z", 1, v) for v in vals], "zone_id string, dispatch_hour_bucket int, duration_min double")
    fences = cleaning.group_fences(df, ["zone_id", "dispatch_hour_bucket"], "duration_min").first()
    assert (fences["lower_fence"], fences["upper_fence"]) == (8.0, 16.0)
    out = cleaning.flag_outliers(df).collect()
    assert {r["duration_min"] for r in out if r["is_outlier"]} == flagged


def test_one_row_group_is_never_an_outlier_and_null_key_is(spark):
    df = spark.createDataFrame([("z", 1, 5.0), (None, 1, 5.0)],
                               "zone_id string, dispatch_hour_bucket int, duration_min double")
    out = {r["zone_id"]: r["is_outlier"] for r in cleaning.flag_outliers(df).collect()}
    assert out == {"z": False, None: True}


def test_standardize_labels(spark):
    # Made-up dirty labels for the test: padded, abbreviated, lower-case, unknown.
    labels = ["\tN. Zone 1 ", "N Zone 2", "n. zone 1", "N. Zone 3", None,
              " South Zone 1　", "East  Zone 1\n"]
    df = spark.createDataFrame([(x,) for x in labels], "zone_id string")
    aliases = spark.createDataFrame(
        [("N. Zone 1", "North Zone 1"), ("N. Zone 2", "North Zone 2"),
         ("N Zone 1", "North Zone 1"), ("N Zone 2", "North Zone 2")], "alias string, zone_id string")
    out = [r["zone_id"] for r in cleaning.standardize_labels(df, aliases).collect()]
    assert sorted(out, key=str) == sorted(["North Zone 1", "North Zone 2", "n. zone 1", "N. Zone 3",
                                           None, "South Zone 1", "East  Zone 1"], key=str)


def test_strip_matches_python_unicode_white_space(spark):
    # Made-up strings for the test, padded with assorted Unicode white space.
    samples = ["\u00a0a\u3000", "\u2003b\u2009", "\u205fc\u202f", "d\u0085", "\u1680e\u2028\u2029", "\tf g\n"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_white_space("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_describe(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = stats.describe(df, ["x"]).first()
    assert r["count"] == 4 and r["mean"] == 2.5
    assert math.isclose(r["std"], 1.2909944, rel_tol=1e-6)
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 3.25)


def test_correlation_constant_column_is_null_not_error(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, None), (3.0, 5.0, 5.0), (4.0, 5.0, 4.0)],
                               "a double, b double, c double")
    got = {(r["x"], r["y"]): r["corr"] for r in stats.pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None
    assert math.isclose(got[("a", "c")], 0.785714, rel_tol=1e-5)
    assert got[("c", "a")] == got[("a", "c")] and got[("a", "a")] == 1.0


def test_trailing_mean_counts_rows_not_days(spark):
    days = [1, 2, 3, 4, 9, 10]
    df = spark.createDataFrame([(dt.date(2026, 5, d), float(i + 1)) for i, d in enumerate(days)],
                               "date date, v double")
    out = [r["r"] for r in stats.trailing_mean(df, "date", "v", 5, "r").orderBy("date").collect()]
    assert out == [None, None, None, None, 3.0, 4.0]


def test_duration_minutes_fractional(spark):
    df = spark.createDataFrame([(T0, T0 + dt.timedelta(seconds=90.5))], "a timestamp_ntz, b timestamp_ntz")
    assert math.isclose(df.select(duration_minutes("a", "b")).first()[0], 1.508333, rel_tol=1e-6)


def test_round_half_even_matches_numpy(spark):
    vals = [0.25, 0.35, 2.45, 8.65, -0.25, 1.05]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 1)).collect()]
    assert got == [float(np.round(v, 1)) for v in vals]
    assert got[:4] == [0.2, 0.4, 2.4, 8.6]


def test_histogram_last_bin_closed_and_constant_column(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,)], "x double")
    assert [r["count"] for r in charts.histogram(df, "x", 3).orderBy("bin").collect()] == [1, 1, 2]
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = charts.histogram(const, "x", 30).orderBy("bin").collect()
    assert rows[0]["bin_start"] == 4.5 and rows[-1]["bin_end"] == 5.5
    assert sum(r["count"] for r in rows) == 2


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.gamma(2.0, 10.0, 2000), 1)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = [r["count"] for r in charts.histogram(df, "x", 30).orderBy("bin").collect()]
    assert got == np.histogram(vals, bins=30)[0].tolist()


def test_density_matches_direct_sum(spark):
    vals = np.array([1.0, 2.0, 2.0, 3.5, 7.0])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = charts.gaussian_density(df, "x", 30, 200).orderBy("point").collect()
    n, sd = len(vals), vals.std(ddof=1)
    h, step = sd * n ** -0.2, (vals.max() - vals.min()) / 30
    grid = np.linspace(vals.min(), vals.max(), 200)
    expected = [step / h * np.sum(np.exp(-((x - vals) / h) ** 2 / 2) / math.sqrt(2 * math.pi)) for x in grid]
    assert np.allclose([r["density"] for r in got], expected, rtol=1e-9)
    assert np.allclose([r["x"] for r in got], grid)


def test_box_stats_whiskers_are_data_values(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    df = spark.createDataFrame([("z", v) for v in vals], "zone string, cost double")
    r = charts.box_stats(df, "zone", "cost").first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    assert (r["q1"], r["q3"]) == (q1, q3)
    assert r["whisker_high"] == 5.0 and r["whisker_low"] == 1.0 and r["outliers"] == 1


def test_zscore_population_std_and_constant(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (4.0, 7.0)], "a double, c double")
    out = zscore(df, ["a", "c"]).orderBy("a").collect()
    assert np.allclose([r["a_z"] for r in out], [-1.3416408, -0.4472136, 0.4472136, 1.3416408])
    assert [r["c_z"] for r in out] == [0.0] * 4


def test_ordinal_codes(spark):
    df = spark.createDataFrame([("North",), ("N. x",), (None,), ("East",), ("North",)], "z string")
    got = {r["z"]: r["code"] for r in
           ranking.ordinal_codes(df, "z").collect()}
    assert got == {"North": 2, "N. x": 1, None: -1, "East": 0}


def test_global_row_index_matches_sort(spark):
    rng = np.random.default_rng(11)
    vals = rng.permutation(5000).tolist()
    df = spark.createDataFrame([(int(v),) for v in vals], "v long").repartition(7)
    out = ranking.global_row_index(df, ["v"], "i").collect()
    assert all(r["i"] == r["v"] for r in out)


def test_route_example(spark):
    stops = spark.createDataFrame(
        [("v", dt.date(2026, 5, 4), i + 1, f"d{i}", km) for i, km in enumerate([7.0, 2.0, 4.5])],
        "van_id string, date date, record_seq long, delivery_id string, distance_km double")
    tour = routing.tours(routing.sequence(routing.first_stops(stops))).first()
    assert tour["tour"] == [0, 2, 3, 1, 0] and tour["cost"] == 1600 and tour["stops"] == 3


@pytest.mark.parametrize("quantiles, error", [(exact_quantiles, 1e-12), (approx_quantiles, 0.005)])
def test_quantiles_match_numpy_with_a_hot_group(spark, many_partitions, quantiles, error):
    rng = np.random.default_rng(5)
    groups = ["hot"] * 6000 + ["a"] * 37 + ["b"] * 2 + ["c"]
    vals = np.round(rng.normal(50, 20, len(groups)), 2)
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, vals)], "g string, v double")
    got = {r["g"]: r for r in quantiles(df.repartition(9), ["g"], "v",
                                        {"q1": 0.25, "med": 0.5, "q9": 0.9}).collect()}
    for g in set(groups):
        sub = vals[np.array(groups) == g]
        assert got[g]["n"] == len(sub)
        for name, p in [("q1", 0.25), ("med", 0.5), ("q9", 0.9)]:
            assert math.isclose(got[g][name], float(np.quantile(sub, p)), rel_tol=error, abs_tol=1e-12)


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([("", None), (" ", 1.0), (None, 2.0)], "s string, x double")
    got = {r["column_name"]: r["null_count"] for r in quality.null_counts(df).collect()}
    assert got == {"s": 1, "x": 1}


def test_labels_from_numbers_and_flags(spark):
    df = spark.createDataFrame([(7, True), (123456, False), (None, None)], "n long, ok boolean")
    got = [tuple(r) for r in df.select(padded_id("D", "n", 5), outcome_from_flag("ok")).collect()]
    assert got == [("D00007", "DELIVERED"), ("D123456", "REDELIVERY_REQUIRED"), (None, None)]


def test_approximate_quantiles_stay_within_their_error(spark):
    df = spark.range(-50_000, 150_000).select(F.lit("g").alias("g"), F.col("id").cast("double").alias("v"))
    odd = spark.createDataFrame([("none", None), ("zero", 0.0), (None, 1.0)], "g string, v double")
    got = {r["g"]: tuple(r)[1:] for r in approx_quantiles(df.union(odd), ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    assert got["none"] == (0, None, None) and got["zero"] == (1, 0.0, 0.0) and got.keys() == {"g", "none", "zero"}
    n, q1, q3 = got["g"]
    assert n == 200_000 and abs(q1) <= 1 and abs(q3 - 100_000) <= 500


def test_global_quantiles_without_keys(spark, many_partitions):
    rng = np.random.default_rng(8)
    vals = rng.exponential(10.0, 3001)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double").repartition(6)
    got = exact_quantiles(df, [], "v", {"q": 0.37}).first()
    assert got["n"] == len(vals)
    assert math.isclose(got["q"], float(np.quantile(vals, 0.37)), rel_tol=1e-12)


def test_missing_feed_is_an_error_not_an_empty_table(spark):
    from pyspark.errors import AnalysisException
    from parcelflow.session import work_path
    from parcelflow.sources.tables import read_delivery_feed
    with pytest.raises(AnalysisException):
        read_delivery_feed(spark, work_path(spark, "no_such_table"))


def test_feed_keeps_declared_types_and_turns_nan_into_null(spark):
    from parcelflow import schemas
    from parcelflow.session import work_path
    from parcelflow.sources.tables import read_delivery_feed
    row = {name: None for name in schemas.RAW_NAMES}
    row.update(delivery_id="D1", record_seq=1, distance_km=float("nan"), transport_cost=20.0)
    path = work_path(spark, "nan_feed")
    spark.createDataFrame([row], schemas.RAW_SCHEMA).write.parquet(path)
    back = read_delivery_feed(spark, path)
    assert back.schema == schemas.RAW_SCHEMA
    r = back.first()
    assert r["distance_km"] is None and r["transport_cost"] == 20.0


def test_density_of_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    rows = charts.gaussian_density(df, "x", 30, 200).collect()
    assert len(rows) == 200 and all(r["density"] is None for r in rows)


def test_exact_quantiles_of_extreme_values_equal_sorting(spark):
    # Made-up values for the test: repeats, both signs, nearly equal ones, the largest and the smallest.
    values = sorted([0.0, -0.0, -1.5, -1.5000001, -1e300, 1e300, 5e-324, -5e-324, 3.0, 3.0, 3.0, 1.0, 1.0000001, float("inf")]) + [float("nan")]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    row = exact_quantiles(df, [], "v", {f"p{i}": i / 14 for i in range(15)}).first()
    assert row["n"] == 15
    for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11):
        assert row[f"p{i}"] == pytest.approx(values[i], rel=1e-12, abs=1e-300)
    assert np.isnan(row["p14"])
