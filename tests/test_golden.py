"""A small hand-worked retail case: every layer, test and monitor checked by value.

The names, emails and prices below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import raw_customers, raw_orders, raw_products
from martcraft.plans import health, quality
from martcraft.plans.retail import RetailPipeline

AS_OF = dt.date(2025, 1, 5)

CUSTOMERS = [
    ("C1", " Ava ", "Kim", "ava@example.com", "US", "2024-06-01", "2024-07-01 00:00:00"),
    ("C2", "Ava", "Kim", " AVA@Example.com ", "CA", "2024-09-01", "2024-09-01 00:00:00"),
    ("C3", "Noah", "Lee", "", "", "2024-06-05", "2024-06-05 00:00:00"),
    ("C4", "Zoe", "Hall", None, "UK", "2024-06-06", "2024-06-06 00:00:00"),
]
PRODUCTS = [
    ("P1", "S1", "Lamp", "Home", "99.00"),
    ("P1", "S1", "Lamp", "Home", "101.00"),
    ("P2", "S2", "Desk", "", "$1,299.99"),
]
ORDERS = [
    ("L1", "O1", "C1", "P1", "2", "10.00", "usd", "Completed", "2025-01-01 10:00:00"),
    ("L1", "O1", "C1", "P1", "2", "10.00", "usd", "Completed", "2025-01-01 10:00:00"),
    ("L2", "O1", "C1", "P2", "1", "100.00", "Eur", "COMPLETED", "01/01/2025 10:05"),
    ("L3", "O2", "C3", "P1", "3", "10.00", "GBP", "completed", "2025-01-03"),
    ("L4", "O3", "", "P1", "1", "5.00", "USD", "completed", "2025-01-03 09:00:00"),
    ("L5", "O4", "C2", "P1", "1", "7.00", "USD", "completed", "2025-01-03 09:30:00"),
    ("L6", "O5", "C1", "P9", "1", "9.00", "JPY", "completed", "2025-01-03 11:00:00"),
    ("L7", "O6", "C1", "P1", "1", "50.00", "USD", "cancelled", "2025-01-03 12:00:00"),
    ("L8", "O7", "C1", "P1", "-1", "10.00", "USD", "completed", "2025-01-01"),
    ("L9", "O8", "C1", "P1", "1", "10.00", "USD", "completed", "not-a-date"),
    ("L10", "O9", "C1", "P1", "1", "10.00", "USD", "completed", "2025-01-01 08:00:00"),
    ("L10", "O9", "C1", "P1", "0", "10.00", "USD", "completed", "2025-01-02 08:00:00"),
]


@pytest.fixture(scope="module")
def pipe(spark):
    return RetailPipeline(spark, raw_orders(spark, ORDERS), raw_customers(spark, CUSTOMERS),
                          raw_products(spark, PRODUCTS), as_of=AS_OF)


def test_staged_orders_keep_newest_valid_copy(pipe):
    ids = sorted(r.order_line_id for r in pipe.stg_orders.collect())
    assert ids == ["L1", "L2", "L3", "L4", "L5", "L6", "L7"]


def test_customers_merge_duplicate_email(pipe):
    rows = {r.customer_id: r for r in pipe.stg_customers.collect()}
    assert sorted(rows) == ["C1", "C3", "C4"]
    assert rows["C1"].first_name == "Ava"
    assert rows["C3"].country == "Unknown" and rows["C3"].email is None


def test_products_keep_highest_numeric_price(pipe):
    rows = {r.product_id: r for r in pipe.stg_products.collect()}
    assert rows["P1"].unit_price_usd == 101.00
    assert rows["P2"].unit_price_usd == 1299.99
    assert rows["P2"].category == "Uncategorized"


def test_line_revenue_and_orphans(pipe):
    rows = {r.order_line_id: r for r in pipe.order_lines.collect()}
    revenue = {k: r.line_revenue_usd for k, r in rows.items()}
    assert revenue == {"L1": 20.00, "L2": 108.00, "L3": 38.10, "L4": 5.00, "L5": 7.00,
                       "L6": None, "L7": 50.00}
    assert {k for k, r in rows.items() if r.is_orphan_order} == {"L4", "L5"}
    assert rows["L6"].product_category is None


def test_daily_mart(pipe):
    rows = [tuple(r) for r in pipe.daily_revenue.collect()]
    assert rows == [(dt.date(2025, 1, 1), 1, 2, 128.00, 128.00),
                    (dt.date(2025, 1, 3), 4, 4, 50.10, 12.53)]


def test_lifetime_value_mart(pipe):
    rows = {r.customer_id: r for r in pipe.customer_lifetime_value.collect()}
    assert sorted(rows) == ["C1", "C3"]
    c1, c3 = rows["C1"], rows["C3"]
    assert (c1.first_order_date, c1.last_order_date, c1.total_orders) == (
        dt.date(2025, 1, 1), dt.date(2025, 1, 3), 2)
    assert (c1.lifetime_revenue_usd, c1.avg_order_value_usd, c1.days_since_last_order) == (
        128.00, 64.00, 2)
    assert (c3.total_orders, c3.lifetime_revenue_usd, c3.days_since_last_order) == (1, 38.10, 2)


def test_data_test_report(pipe):
    report = {r.test_name: (r.failures, r.status) for r in quality.test_report(pipe).collect()}
    assert len(report) == 25
    failing = {k for k, v in report.items() if v[1] == "fail"}
    assert failing == {"relationships:stg_orders.customer_id",
                       "relationships:stg_orders.product_id",
                       "accepted_values:stg_orders.currency"}


def test_health_checks(pipe, tmp_path):
    log = str(tmp_path / "health")
    checked = dt.datetime(2025, 1, 5, 6, 0, 0)
    rows = {r.check_name: r for r in health.run_health_checks(pipe, log, checked, raise_on_failure=False).collect()}
    assert rows["freshness_days_stale"].metric_value == 2.0
    assert rows["freshness_days_stale"].status == "PASS"
    assert rows["volume_latest_vs_trailing_avg"].metric_value == 2.0
    assert rows["volume_latest_vs_trailing_avg"].status == "PASS"
    assert rows["null_rate_revenue"].status == "PASS"
    assert rows["null_rate_customer_email"].metric_value == 0.5
    assert rows["null_rate_customer_email"].status == "FAIL"
    assert rows["orphan_order_rate"].metric_value == pytest.approx(2 / 7)
    assert rows["orphan_order_rate"].status == "FAIL"
    assert rows["freshness_days_stale"].details.startswith("latest revenue date: 2025-01-03")
    # A second run appends five more rows and leaves the first ones untouched.
    health.run_health_checks(pipe, log, checked + dt.timedelta(days=1), raise_on_failure=False)
    stored = pipe.spark.read.parquet(log)
    assert stored.count() == 10
    assert stored.where(F.col("checked_at") == F.lit(checked)).count() == 5


def test_health_check_failure_is_signalled(pipe, tmp_path):
    with pytest.raises(health.HealthCheckFailed):
        health.run_health_checks(pipe, str(tmp_path / "log"))


def test_cleaning_audit(pipe):
    rows = {(r.relation, r.outcome): r.row_count
            for r in quality.cleaning_audit_counts(pipe).collect()}
    assert rows[("stg_orders", "kept")] == 7
    assert rows[("stg_orders", "duplicate")] == 2
    assert rows[("stg_orders", "bad_quantity")] == 2
    assert rows[("stg_orders", "bad_created_at")] == 1
    assert rows[("stg_customers", "merged")] == 1
    assert rows[("stg_customers", "kept")] == 3
    assert rows[("stg_products", "duplicate")] == 1


def test_empty_inputs_pass_tests_and_fail_monitors(spark, tmp_path):
    empty = RetailPipeline(spark, raw_orders(spark, []), raw_customers(spark, []),
                           raw_products(spark, []), as_of=AS_OF)
    report = quality.test_report(empty).collect()
    assert len(report) == 25 and all(r.status == "pass" for r in report)
    checks = health.run_health_checks(empty, str(tmp_path / "h"), raise_on_failure=False).collect()
    assert len(checks) == 5
    assert all(r.status == "FAIL" and r.metric_value is None for r in checks)


def test_mart_off_by_a_cent_fails_reconciliation(spark):
    lines = spark.createDataFrame([("completed", 1000), ("completed", 250), ("pending", 99)],
                                  "status string, line_revenue_cents long")
    for revenue, gaps in ((12.50, 0), (12.504, 0), (12.51, 1), (112.5, 1)):
        daily = spark.createDataFrame([(revenue,)], "revenue_usd double")
        assert quality.reconciliation_gap(daily, lines).count() == gaps


def test_small_rates_and_long_prices_are_exact(spark):
    from martcraft.functions.money import convert_to_usd, read_price
    row = spark.createDataFrame([("1000.12345", "JPY")], "price string, currency string") \
        .select(convert_to_usd(read_price("price"), "currency", {"JPY": "0.0067"}).alias("usd")).first()
    assert float(row.usd) == pytest.approx(1000.12345 * 0.0067, abs=1e-12)
