"""The failure risk is the unpenalised logistic fit, or null where none exists."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from parcelflow.operators.models import fit_logistic
from parcelflow.plans import modelling
from parcelflow.plans.cleaning import CLEANED_DELIVERIES_CTE

from helpers import duck


def newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x, b = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (y - p))
    return b


def test_risk_equals_a_fit_over_single_rows(spark, small_dir):
    rows = duck(f"""WITH {CLEANED_DELIVERIES_CTE}
        SELECT delivery_id, CAST(dispatch_time AS DATE) AS date, distance_km, first_attempt_success AS success,
               congestion * (1 + 0.15 * sin(isodow(dispatch_time) - 1)) AS traffic
        FROM cleaned JOIN zones USING (zone_id) WHERE distance_km IS NOT NULL AND dispatch_time IS NOT NULL""", small_dir)
    recent = rows["date"] > rows["date"].max() - datetime.timedelta(days=7)
    x, failed = rows[["distance_km", "traffic"]].to_numpy(), 1.0 - rows["success"].to_numpy(float)
    fit = newton(x[~recent], failed[~recent])
    expected = dict(zip(rows["delivery_id"][recent], 1 / (1 + np.exp(-(fit[0] + x[recent] @ fit[1:]))), strict=True))
    found = {r.delivery_id: r.fail_risk for r in modelling.first_attempt_risk(spark, small_dir).collect()}
    assert found == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("rows", [
    [],
    [(1.0, 2.0, True), (2.0, 5.0, True), (3.0, 1.0, True)],                         # one label only
    [(float(i), float(i % 3), i > 5) for i in range(12)],                           # told apart by x
    [(float(i), 2.0 * i, i % 3 == 0) for i in range(12)],                           # y depends on x
    [(float(i), 7.0, i % 3 == 0) for i in range(12)],                               # y is constant
    [(1.0, float(i % 4), i % 8 < 4) for i in range(16)] + [(2.0, 0.0, True)] * 3,    # told apart in part
], ids=["empty", "one label", "separated", "dependent", "constant", "partly separated"])
def test_no_fit_where_none_is_best(spark, rows):
    assert fit_logistic(spark.createDataFrame(rows, "x double, y double, hit boolean"), ["x", "y"], "hit") is None
