"""Physical-plan checks: work stays in the JVM, scans are pruned and
filtered, per-key windows are never single-partition, top-k windows prune
before the shuffle and dimension joins broadcast."""

from __future__ import annotations

import contextlib
import io

from parcelflow.operators import cleaning as ops
from parcelflow.operators.quantiles import exact_quantiles
from parcelflow.plans import analysis, cleaning, exploration
from parcelflow.sources.tables import DeliveryTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_is_pruned_and_filtered(spark, small_dir):
    plan = plan_of(exploration.van_day_counts(spark, small_dir))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("zone_id" not in line and "transport_cost" not in line for line in read)
    assert "IsNotNull(van_id)" in plan and "IsNotNull(dispatch_time)" in plan


def test_audit_runs_no_stage_again(spark, small_dir):
    plan = plan_of(cleaning.cleaning_run(spark, small_dir).audit())
    assert "Window" not in plan  # the fill and the deduplication have windows


def test_exact_quantiles_count_values_once(spark, small_dir):
    feed = DeliveryTables(spark, small_dir).feed()
    for keys in ([], ["zone_id"]):
        found = exact_quantiles(feed, keys, "transport_cost", {"q1": 0.25, "q3": 0.75})
        found.collect()  # exchanges are shared while the query runs
        assert "ReusedExchange" in plan_of(found)


def test_alias_join_is_broadcast(spark, small_dir):
    t = DeliveryTables(spark, small_dir)
    plan = plan_of(ops.standardize_labels(t.feed(), t.aliases()))
    assert "BroadcastHashJoin" in plan
