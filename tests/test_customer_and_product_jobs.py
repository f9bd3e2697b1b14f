"""Persons, baskets, exchange rates, price history, refunds and unreadable values on small tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from helpers import raw_customers, raw_orders, raw_products
from martcraft import schemas
from martcraft.operators.asof import join_last_observed
from martcraft.operators.baskets import count_pairs
from martcraft.plans import exchange, people, price_history, readability, refunds, staging
from martcraft.plans.enrich import revenue_lines

DAY = dt.date


def _account(name, email):
    return (name, "A", "B", email, "DE", "2025-01-01", "2025-01-02 00:00:00")


def _line(line, order, customer="C-1", product="P-1", quantity="1", price="10.00", currency="USD", status="completed",
          at="2025-01-06 10:00:00"):
    return (line, order, customer, product, quantity, price, currency, status, at)


def test_accounts_are_linked_in_chains_and_through_a_common_email(spark):
    rows = [_account("C-3", "x@a.example"), _account("C-2", " X@A.example "), _account("C-2", "y@a.example"),
            _account("C-1", "y@a.example"), _account("C-8", None), _account("C-9", " ")]
    rows += [_account(f"D-{i:04}", "shared@a.example") for i in range(3000)]
    got = dict(map(tuple, people.account_people(raw_customers(spark, rows)).collect()))
    assert {got[c] for c in ("C-1", "C-2", "C-3")} == {"C-1"}
    assert got["C-8"] == "C-8" and got["C-9"] == "C-9"
    assert {got[f"D-{i:04}"] for i in range(3000)} == {"D-0000"} and len(got) == 3005


def test_a_person_is_credited_with_all_accounts(spark):
    customers = raw_customers(spark, [_account("C-1", "x@a.example"), _account("C-2", "x@a.example"), _account("C-3", None)])
    lines = revenue_lines(staging.stage_orders(raw_orders(spark, [
        _line("L1", "O1"), _line("L2", "O1", customer="C-2", price="5.00"), _line("L3", "O2", customer="C-3", currency="JPY"),
        _line("L4", "O3", customer="unknown"), _line("L5", "O4", status="pending")])))
    value = people.value_by_person(lines, people.account_people(customers), staging.stage_customers(customers))
    assert {r.person_id: tuple(r)[1:] for r in value.collect()} == {
        "C-1": (2, DAY(2025, 1, 6), DAY(2025, 1, 6), 1, 15.0, 5.0),
        "C-3": (1, DAY(2025, 1, 6), DAY(2025, 1, 6), 1, None, None)}


@pytest.mark.parametrize("group_items", [3, 256])
def test_pairs_equal_a_plain_count(spark, group_items):
    rng = random.Random(3)
    baskets = {b: {f"p{rng.randint(0, 30)}" for _ in range(rng.choice([1, 2, 3, 25]))} for b in range(60)}
    items = spark.createDataFrame([(b, i) for b, held in baskets.items() for i in held], "o int, i string")
    got = {(r.item_a, r.item_b): r.together for r in count_pairs(items, "o", "i", group_items).collect()}
    assert got == Counter(p for held in baskets.values() for p in combinations(sorted(held), 2))


def test_rates_carry_over_gaps(spark):
    rates = spark.createDataFrame([("EUR", DAY(2025, 1, 3), "1.10"), ("EUR", DAY(2025, 1, 6), "1.20"), ("EUR", DAY(2025, 1, 7), None),
                                   ("GBP", DAY(2025, 1, 1), "1.30")], "currency string, rate_date date, rate string")
    days = {"2025-01-02": None, "2025-01-03": 11.0, "2025-01-05": 11.0, "2025-01-06": 12.0, "2025-01-07": 12.0, "2025-03-01": 12.0}
    lines = [_line(f"L{i}", f"O{i}", currency="EUR", at=day) for i, day in enumerate(days)]
    lines += [_line("A", "A", currency="GBP", at="2025-02-01"), _line("B", "B", currency="JPY", at="2025-02-02"),
              _line("C", "C", at="2025-02-03")]
    got = {str(r.date_day): r for r in exchange.revenue_at_daily_rates(raw_orders(spark, lines), rates).collect()}
    assert {d: got[d].revenue_usd for d in days} == days
    assert got["2025-01-06"].fx_effect_usd == 1.2 and got["2025-01-02"].fx_effect_usd is None
    assert got["2025-02-01"].revenue_usd == 13.0 and got["2025-02-02"].revenue_usd is None
    assert got["2025-02-03"].revenue_usd == 10.0 and got["2025-02-03"].fx_effect_usd == 0.0


def test_no_observations(spark):
    facts = spark.createDataFrame([("EUR", DAY(2025, 1, 3))], "c string, d date")
    none = spark.createDataFrame([], "c string, at date, rate int")
    assert join_last_observed(facts, "d", "c", none, "at", "rate").collect()[0].rate is None


def _catalog(spark, rows):
    return spark.createDataFrame([(p, None, "n", None, price, DAY(2025, month, 1)) for p, price, month in rows],
                                 schemas.RAW_CATALOG_EXTRACTS)


def test_price_versions_open_when_the_price_changes(spark, tmp_path):
    first = [("a", "$5.00", 1), ("a", "4.00", 1), ("a", "5", 2), ("a", "1,000", 3), ("b", "TBD", 1), ("b", "7", 2)]
    later = [("a", "5.0", 5), ("b", "n/a", 5), ("c", "1", 5)]
    store = price_history.PriceHistoryStore(spark, str(tmp_path / "prices"))
    store.rebuild(_catalog(spark, first))
    folded = store.fold(_catalog(spark, later))
    expected = {("a", 5.0, DAY(2025, 1, 1), DAY(2025, 3, 1)), ("a", 1000.0, DAY(2025, 3, 1), DAY(2025, 5, 1)),
                ("a", 5.0, DAY(2025, 5, 1), None), ("b", 7.0, DAY(2025, 2, 1), None), ("c", 1.0, DAY(2025, 5, 1), None)}
    assert set(map(tuple, folded.collect())) == expected
    versions = store.table.versions()
    assert set(map(tuple, store.fold(_catalog(spark, later)).collect())) == expected
    assert set(map(tuple, store.rebuild(_catalog(spark, first + later)).collect())) == expected
    assert store.table.versions() == versions


def test_refund_lags_equal_a_plain_recomputation(spark):
    rng = random.Random(8)
    rows = []
    for line in range(80):
        for _ in range(rng.randint(1, 6)):
            at = rng.choice(["", f"2025-01-{rng.randint(1, 20):02} {rng.randint(0, 3):02}:00:00"])
            rows.append(_line(f"L{line}", "O", product=rng.choice(["P-1", " P-2", "", "P-9"]), at=at,
                              status=rng.choice(["completed", "Refunded ", "pending"])))
    rows += rows[:30]
    catalog = staging.stage_products(raw_products(spark, [("P-1", None, "n", "Lamps", "1"), ("P-2", None, "n", "Shoes", "1")]))
    lags: dict[str, list] = {}
    for line in {r[0] for r in rows}:
        own = [(dt.datetime.fromisoformat(r[8]), r[7].strip().lower(), r[3].strip() or None) for r in rows if r[0] == line and r[8]]
        done = min((at for at, status, _ in own if status == "completed"), default=None)
        after = [(at, product is None, product or "") for at, status, product in own if done and status == "refunded" and at > done]
        if after:
            at, _, product = min(after)
            lags.setdefault({"P-1": "Lamps", "P-2": "Shoes"}.get(product, "Unknown product"), []).append((at.date() - done.date()).days)
    got = {r.category: tuple(r)[1:] for r in refunds.refund_lags(refunds.refunded_lines(raw_orders(spark, rows)), catalog).collect()}
    assert got == {c: (len(x), min(x), float(median(x)), pytest.approx(sum(x) / len(x)), max(x)) for c, x in lags.items()}


def test_unreadable_values_stop_the_caller(spark, tmp_path):
    # Made-up delivery with damaged numbers and dates.
    orders = [_line("1", "O", quantity="1.5"), _line("2", "O", quantity=" +7 "), _line("3", "O", quantity="99999999999"),
              _line("4", "O", price="1e3"), _line("5", "O", price="12.3.4"), _line("6", "O", price=""), _line("7", "O", price=None),
              _line("8", "O", at="2025-02-30"), _line("9", "O", quantity="1.5")]
    customers = [_account("C-1", None), ("C-2", "A", "B", None, None, "01.02.2025", "2025-1-2")]
    folder = str(tmp_path)
    raw_orders(spark, orders).write.parquet(f"{folder}/raw_orders.parquet")
    raw_customers(spark, customers).write.parquet(f"{folder}/raw_customers.parquet")
    raw_products(spark, [("P", None, "n", None, "$1,0.5"), ("P", None, "n", None, "soon")]).write.parquet(f"{folder}/raw_products.parquet")
    got = {tuple(r) for r in readability.unreadable_raw_values(spark, folder).collect()}
    assert got == {("raw_orders", "quantity", "1.5", 2), ("raw_orders", "quantity", "99999999999", 1),
                   ("raw_orders", "unit_price", "12.3.4", 1), ("raw_orders", "unit_price", "", 1),
                   ("raw_orders", "created_at", "2025-02-30", 1), ("raw_customers", "signup_date", "01.02.2025", 1),
                   ("raw_products", "unit_price_raw", "soon", 1)}
    with pytest.raises(readability.UnreadableValues, match="6 unreadable values in 7 rows"):
        readability.require_readable(spark, folder)


def test_readable_delivery_passes(spark, sf0001):
    report = readability.require_readable(spark, sf0001)
    assert report.where(F.col("column_name") != "created_at").count() == 0
