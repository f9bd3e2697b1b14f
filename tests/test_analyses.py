"""Analyses, arrivals and data tests against brute-force versions over small tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martcraft.plans import analytics, health, quality
from martcraft.plans.retail import RetailPipeline


@pytest.fixture(scope="module")
def pipe(spark, sf0001):
    return RetailPipeline.from_folder(spark, sf0001)


@pytest.fixture(scope="module")
def lines(pipe):
    return [r.asDict() for r in pipe.order_lines.collect()]


def _completed(lines):
    return [r for r in lines if r["status"] == "completed"]


def _cents(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def test_daily_mart_by_hand(pipe, lines):
    by_day = defaultdict(list)
    for r in _completed(lines):
        by_day[r["order_date"]].append(r)
    got = {r.date_day: r for r in pipe.daily_revenue.collect()}
    assert set(got) == set(by_day)
    for day, rows in by_day.items():
        cents = _cents([r["line_revenue_cents"] for r in rows])
        orders = len({r["order_id"] for r in rows})
        assert got[day].order_lines == len(rows) and got[day].orders == orders
        assert got[day].revenue_usd == (None if cents is None else cents / 100)


def test_status_mix_matches_daily_mart(pipe):
    mix = {r.order_date: r for r in analytics.status_mix(pipe.order_lines)
           .where(F.col("status") == "completed").collect()}
    for d in pipe.daily_revenue.collect():
        m = mix[d.date_day]
        assert (m.lines, m.orders, m.revenue_usd) == (d.order_lines, d.orders, d.revenue_usd)


def test_country_revenue_adds_up_to_mart(pipe):
    total = pipe.daily_revenue.agg(F.sum("revenue_usd")).first()[0]
    by_country = analytics.revenue_by_current_country(pipe.order_lines) \
        .agg(F.sum("revenue_usd")).first()[0]
    assert by_country == pytest.approx(total, abs=0.01)


def test_rolling_revenue_by_hand(pipe):
    days = {r.date_day: r.revenue_usd for r in pipe.daily_revenue.collect()}
    rolling = analytics.rolling_revenue(
        analytics.daily_revenue_cents(pipe.revenue_lines)).collect()
    for r in rolling:
        window = [v for d, v in days.items() if r.date_day - dt.timedelta(days=27) <= d <= r.date_day]
        present = [v for v in window if v is not None]
        assert r.days_28d == len(window)
        assert r.revenue_28d == pytest.approx(sum(present) if present else None)


def test_volume_baseline_last_day_equals_metric(pipe):
    baseline = health.daily_volume(pipe.order_lines).orderBy(F.desc("date_day")).first()
    metric = health.volume_metric(pipe.order_lines).first().metric_value
    assert baseline.ratio == pytest.approx(metric)


def test_concentration_by_hand(pipe):
    clv = sorted(((r.revenue_cents, r.customer_id) for r in pipe.customer_lifetime_value.collect()
                  if r.revenue_cents is not None), key=lambda t: (-t[0], t[1]))
    total = sum(c for c, _ in clv)
    got = {r.top_share: r for r in analytics.revenue_concentration(
        pipe.customer_lifetime_value).collect()}
    for share in (0.01, 0.1, 0.5):
        k = math.ceil(share * len(clv))
        top = sum(c for c, _ in clv[:k])
        assert got[share].customers == k
        assert got[share].revenue_usd == pytest.approx(top / 100)
        assert got[share].revenue_share == pytest.approx(top / total)


def test_top_customers_ranked(pipe):
    rows = analytics.top_customers(pipe.customer_lifetime_value).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    values = [r.lifetime_revenue_usd for r in rows]
    assert values == sorted(values, reverse=True)


def test_approximations_within_bounds(pipe, lines):
    exact = defaultdict(set)
    for r in _completed(lines):
        exact[r["order_date"]]
        if r["customer_id"] is not None:
            exact[r["order_date"]].add(r["customer_id"])
    approx = {r.order_date: r.customers for r in
              analytics.approx_customers_by_day(pipe.order_lines).collect()}
    assert set(approx) == set(exact)
    for day, ids in exact.items():
        assert abs(approx[day] - len(ids)) <= max(0.05 * len(ids), 2)
    counts = defaultdict(int)
    for r in _completed(lines):
        counts[r["product_id"]] += 1
    top = analytics.top_products(pipe.order_lines).collect()
    n = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    reported = {r.product_id: r.lines for r in top}
    for p, c in counts.items():
        if p in reported:
            assert abs(reported[p] - c) <= 0.001 * n
        elif c > twentieth + 0.002 * n:
            pytest.fail(f"heavy product {p} missing")


def test_order_value_quantiles_within_rank_error(pipe, lines):
    values = defaultdict(lambda: defaultdict(list))
    for r in _completed(lines):
        values[r["order_date"].replace(day=1)][r["order_id"]].append(r["line_revenue_cents"])
    for row in analytics.approx_order_value_quantiles(pipe.order_lines).collect():
        orders = sorted(_cents(v) for v in values[row.month].values() if _cents(v) is not None)
        n = len(orders)
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(orders) if v / 100 == row.value]
        assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks)


def test_clv_month_ends_match_recomputed_mart(pipe):
    from martcraft.plans import marts
    history = analytics.clv_month_ends(pipe.order_lines)
    for end in (dt.date(2025, 3, 31), dt.date(2026, 6, 30)):
        upto = pipe.order_lines.where(F.col("order_date") <= F.lit(end))
        brute = marts.customer_rollup_cents(marts.attributable_lines(upto), end).select(
            "customer_id", F.col("total_orders").cast("long"),
            (F.col("revenue_cents") / 100.0).alias("r"), "days_since_last_order")
        got = history.where(F.col("month_end") == F.lit(end)).select(
            "customer_id", "total_orders", F.col("lifetime_revenue_usd").alias("r"),
            "days_since_last_order")
        assert brute.exceptAll(got).count() == 0 and got.exceptAll(brute).count() == 0


def test_audit_accounts_for_every_row(pipe):
    audit = quality.cleaning_audit_counts(pipe).collect()
    per_relation = defaultdict(int)
    kept = {}
    for r in audit:
        per_relation[r.relation] += r.row_count
        if r.outcome == "kept":
            kept[r.relation] = r.row_count
    assert per_relation["stg_orders"] == pipe.raw_orders.count()
    assert per_relation["stg_customers"] == pipe.raw_customers.count()
    assert per_relation["stg_products"] == pipe.raw_products.count()
    assert kept["stg_orders"] == pipe.stg_orders.count()
    assert kept["stg_customers"] == pipe.stg_customers.count()
    rejected = quality.rejected_rows(pipe.raw_orders).count()
    assert rejected == pipe.raw_orders.count() - pipe.stg_orders.count()


def test_checks_catch_defects(spark, pipe):
    bad_daily = pipe.daily_revenue.limit(1).withColumn("revenue_usd", F.lit(-1.0))
    found = quality.negative_revenue(bad_daily, pipe.customer_lifetime_value.limit(0))
    assert found.count() == 1
    future = quality.future_orders(pipe.order_lines, dt.date(2025, 6, 30))
    assert future.count() > 0
    dup = pipe.stg_orders.unionByName(pipe.stg_orders.limit(1))
    assert quality.unique_key_violations({**pipe.published(), "stg_orders": dup}).count() == 1


def test_activity_segments_by_hand(pipe):
    history = analytics.clv_month_ends(pipe.order_lines)
    expected = defaultdict(int)
    for r in history.collect():
        d = r.days_since_last_order
        band = "active" if d <= 90 else "lapsing" if d <= 180 else "churned"
        expected[(r.month_end, band)] += 1
    got = {(r.month_end, r.segment): r.customers
           for r in analytics.activity_segments(history).collect()}
    assert got == dict(expected)
