"""The CSV export of the daily mart.  The mart rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from martcraft.plans.exports import DAILY_REVENUE_SCHEMA, export_daily_revenue

ROWS = [(dt.date(2025, 1, 1), 2, 3, 1234567.1, 617283.55), (dt.date(2025, 1, 2), 1, 1, None, None),
        (dt.date(2025, 1, 3), 1, 1, 0.0, 0.0)]


def test_export_round_trip_and_rerun(spark, tmp_path):
    path = str(tmp_path / "daily")
    daily = spark.createDataFrame(ROWS, DAILY_REVENUE_SCHEMA)
    assert sorted(map(tuple, export_daily_revenue(daily, path).collect())) == ROWS
    lines = {r.value for r in spark.read.text(path).collect()}
    assert {"date_day,orders,order_lines,revenue_usd,avg_order_value_usd", "2025-01-01,2,3,1234567.10,617283.55",
            "2025-01-02,1,1,,", "2025-01-03,1,1,0.00,0.00"} == lines
    again = export_daily_revenue(daily.limit(1), path)
    assert list(map(tuple, again.collect())) == ROWS[:1]
