"""Comparison of stored mart builds, and distinct customers of any period."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from martcraft import schemas
from martcraft.operators.difference import differing_parts
from martcraft.plans import build_review, reach
from martcraft.plans.retail import RetailPipeline

MART = ("customer_id string, email string, country string, signup_date date, first_order_date date, last_order_date date, "
        "total_orders long, lifetime_revenue_usd double, avg_order_value_usd double, days_since_last_order long")


def _customer(number, revenue=10.0, email="e"):
    return (f"C-{number}", email, "DE", None, None, None, 1, revenue, revenue, 3)


def test_changed_customers_are_listed(spark, tmp_path):
    old = [_customer(i) for i in range(500)]
    new = [_customer(i) for i in range(1, 499)] + [_customer(499, 12.5), _customer(900, None)]
    new[0] = _customer(1, email=None)
    stored = [build_review.store_build(spark.createDataFrame(rows, MART), str(tmp_path / name), 64) for name, rows in (("o", old), ("n", new))]
    expected = {("C-0", "removed", None, 10.0, None), ("C-1", "changed", "email", 10.0, 10.0), ("C-900", "added", None, None, None),
                ("C-499", "changed", "lifetime_revenue_usd,avg_order_value_usd", 10.0, 12.5)}
    assert set(map(tuple, build_review.build_difference(*stored).collect())) == expected
    assert 1 <= len(differing_parts(*stored, schemas.CLV_COLUMNS)) <= 4
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert set(map(tuple, build_review.build_difference(*stored[::-1]).collect())) == {(c, swapped[k], n, b, a) for c, k, n, a, b in expected}
    assert build_review.build_difference(stored[0], stored[0]).collect() == []


def test_only_differing_parts_are_read(spark, tmp_path):
    stored = [build_review.store_build(spark.createDataFrame([_customer(i, 1.0 + (i == 7) * x) for i in range(300)], MART),
                                       str(tmp_path / str(x)), 64) for x in (0, 1)]
    difference = build_review.build_difference(*stored)
    assert difference.count() == 1
    plan = difference._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"PartitionFilters: \[[^\]]*part#", plan)) == 2


def test_periods_are_answered_from_daily_summaries(spark, tmp_path):
    rng, first = random.Random(1), dt.date(2025, 1, 1)
    rows = [(first + dt.timedelta(rng.randint(0, 40)), rng.choice([None, *[f"C-{i}" for i in range(3000)]]), "completed") for _ in range(20_000)]
    rows += [(first, "C-pending", "pending")]
    store = reach.DailyBuyers(spark, str(tmp_path / "buyers"))
    store.renew(spark.createDataFrame(rows, "order_date date, customer_id string, status string"))
    late = [(first, f"L-{i}", "completed") for i in range(50)]
    store.renew(spark.createDataFrame([r for r in rows if r[0] == first] + late, "order_date date, customer_id string, status string"))
    rows += late
    periods = [(first, first), (first, first + dt.timedelta(40)), (first + dt.timedelta(5), first + dt.timedelta(9)), (first, first),
               (dt.date(2030, 1, 1), dt.date(2030, 2, 1)), (first, first - dt.timedelta(1))]
    got = store.customers(spark.createDataFrame(periods, "first_day date, last_day date")).collect()
    assert len(got) == 5
    for r in got:
        exact = len({c for d, c, s in rows if r.first_day <= d <= r.last_day and c and s == "completed"})
        assert abs(r.customers - exact) <= max(2, 0.05 * exact)


def test_default_periods_of_the_tables(spark, sf0001):
    lines = RetailPipeline.from_folder(spark, sf0001).revenue_lines.where("status = 'completed'").select("order_date", "customer_id")
    got = reach.distinct_customers_any_period(spark, sf0001)
    assert got.count() == 3 * lines.select("order_date").distinct().count()
    joined = got.join(lines, F.col("order_date").between(F.col("first_day"), F.col("last_day"))) \
        .groupBy("first_day", "last_day", "customers").agg(F.countDistinct("customer_id").alias("exact"))
    assert joined.where(F.abs(F.col("customers") - F.col("exact")) > F.greatest(F.lit(2), F.col("exact") * 0.05)).count() == 0
