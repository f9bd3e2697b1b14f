"""Forecasts scored on held-out periods against naive baselines."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from martcraft.plans import forecasting
from martcraft.plans.health import daily_volume
from martcraft.plans.marts import attributable_lines
from martcraft.plans.retail import RetailPipeline


@pytest.fixture(scope="module")
def pipe(spark, sf001):
    return RetailPipeline.from_folder(spark, sf001)


def test_customer_value_beats_constant_on_held_out_quarter(pipe):
    as_of = dt.date(2026, 4, 3)
    lines = pipe.order_lines.where(F.col("order_date") <= F.lit(as_of))
    predicted = forecasting.predict_customer_value(lines, pipe.stg_customers, as_of)
    actual = forecasting.future_revenue(attributable_lines(pipe.order_lines), as_of)
    rows = predicted.join(actual, "customer_id", "left").select(
        "predicted_revenue_90d", F.coalesce("future_revenue", F.lit(0.0)).alias("actual")).collect()
    logs = [math.log1p(r.actual) for r in rows]
    mean = sum(logs) / len(logs)
    model_err = sum(abs(math.log1p(r.predicted_revenue_90d) - a) for r, a in zip(rows, logs))
    constant_err = sum(abs(mean - a) for a in logs)
    assert len(rows) > 100 and len(rows) == pipe.stg_customers.count()
    assert model_err < constant_err


def test_expected_volume_beats_trailing_average_on_held_out_weeks(pipe):
    as_of = dt.date(2026, 6, 30)
    cutoff = as_of - dt.timedelta(days=28)
    fitted = forecasting.expected_volume(pipe.order_lines, as_of=as_of, train_until=cutoff)
    held = {r.date_day: (r.order_lines, r.expected_lines) for r in fitted.collect()
            if r.order_lines is not None and cutoff < r.date_day <= as_of}
    baseline = {r.date_day: r.trailing_avg for r in daily_volume(pipe.order_lines).collect()
                if r.trailing_avg is not None}
    held = {d: v for d, v in held.items() if d in baseline}
    model_err = sum(abs(n - e) for n, e in held.values())
    naive_err = sum(abs(n - baseline[d]) for d, (n, _) in held.items())
    assert len(held) >= 20
    assert model_err < naive_err
    future = [r for r in fitted.collect() if r.order_lines is None]
    assert 0 < len(future) <= forecasting.FORECAST_DAYS
    assert all(r.expected_lines >= 0 for r in future)


@pytest.mark.parametrize("model, forecast", [
    ("volume_model", lambda p: forecasting.expected_volume(p.revenue_lines)),
])
def test_models_train_on_stored_rows(pipe, monkeypatch, model, forecast):
    class Trained(Exception):
        pass

    class Model:
        def fit(self, rows):
            raise Trained(*rows.inputFiles())

    monkeypatch.setattr(forecasting, model, Model)
    with pytest.raises(Trained) as seen:
        forecast(pipe)
    assert seen.value.args and not any("raw_" in file for file in seen.value.args)


def test_customer_features_by_hand(spark):
    cutoff = dt.date(2026, 1, 1)
    # Order O1 has lines on two days, one of them within the last 90.
    lines = spark.createDataFrame(
        [("C1", "O1", dt.date(2025, 9, 1), 100), ("C1", "O1", dt.date(2025, 12, 1), 50),
         ("C1", "O2", dt.date(2025, 12, 1), 25), ("C1", "O3", dt.date(2024, 6, 1), 25),
         ("C1", "O4", dt.date(2026, 1, 2), 999)],
        "customer_id string, order_id string, order_date date, line_revenue_cents long")
    customers = spark.createDataFrame([("C1", dt.date(2024, 1, 1)), ("C2", dt.date(2025, 12, 22))],
                                      "customer_id string, signup_date date")
    for rows in (lines, forecasting.orders_by_day(lines)):
        found = {r.customer_id: tuple(r)[1:] for r in forecasting.customer_features(rows, customers, cutoff).collect()}
        assert found == {"C1": (31.0, 731.0, 3.0, 2.0, 2.0 / 3, 2.0, 0.75, 2.0, 3.0),
                         "C2": (10.0, 10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)}
