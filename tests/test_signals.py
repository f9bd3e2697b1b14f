"""Failures reach the caller, and given times mean what they say on any machine."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from helpers import raw_orders, raw_products
from martcraft.plans import health, quality


@pytest.fixture
def new_york():
    """The machine's own clock on another zone than the session."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def test_user_defined_checks(spark, sf0001):
    tests = {"nothing": "SELECT * FROM {stg_products} WHERE false", "some": "SELECT product_id, sku FROM {stg_products} LIMIT 3",
             "misspelt": "SELECT no_such_column FROM {stg_products}", "breaks": "SELECT raise_error('no') FROM {stg_products}"}
    monitors = {"low": ("SELECT 0.5", 1.0), "high": ("SELECT count(*) FROM {stg_products}", 1.0), "wrong": ("SELECT FROM", 1.0)}
    rows = {r.check_name: r for r in health.user_defined_checks(spark, sf0001, tests, monitors).collect()}
    assert {n: r.status for n, r in rows.items()} == {"nothing": "PASS", "some": "FAIL", "misspelt": "FAIL", "breaks": "FAIL",
                                                      "low": "PASS", "high": "FAIL", "wrong": "FAIL"}
    assert rows["some"].metric_value == 3 and rows["misspelt"].metric_value is None
    with pytest.raises(health.HealthCheckFailed):
        health.user_defined_checks(spark, sf0001, tests, {}, raise_on_failure=True)


def test_products_without_an_id_are_not_counted_as_kept(spark):
    products = raw_products(spark, [("P-1", None, "n", None, "1"), ("P-1", None, "n", None, "2"), (" ", None, "n", None, "1"), (None, None, "n", None, "1")])
    assert sorted(r.outcome for r in quality.product_outcomes(products).collect()) == ["duplicate", "duplicate", "duplicate", "kept"]
