"""The forecast learns from the past only; the cleaning gets injected defects back."""

from __future__ import annotations

import datetime

import pytest

from parcelflow.plans import cleaning, modelling


def test_forecast_beats_the_training_mean(spark, small_dir):
    found = modelling.late_delivery_forecast(spark, small_dir, max_iter=10).toPandas()
    rows = cleaning.latest_deliveries(spark, small_dir).where("distance_km is not null and dispatch_time is not null").select(
        "delivery_id", "dispatch_time", "duration_min").toPandas()
    dates = rows["dispatch_time"].dt.normalize()
    recent = dates > dates.max() - datetime.timedelta(days=7)
    assert sorted(found["delivery_id"]) == sorted(rows[recent]["delivery_id"])
    scored = rows[recent].merge(found, on="delivery_id").dropna(subset="duration_min")
    mean = rows[~recent]["duration_min"].mean()
    assert (scored["duration_min"] - scored["predicted_min"]).abs().mean() < (scored["duration_min"] - mean).abs().mean()
