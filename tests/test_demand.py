"""The demand forecast sees no later rows and beats repeating last month's units."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import raw_orders
from martcraft.plans import demand
from martcraft.sources.raw import read_raw_orders

START = dt.date(2025, 6, 2)


def _sale(line, product, day, units, loaded=None):
    at = START + dt.timedelta(day)
    loaded = loaded if loaded is not None else day + 1
    return (f"{product}-{line}", f"O-{line}", "C", product, str(units), "1.00", "USD", "completed", str(at),
            dt.datetime.combine(START + dt.timedelta(loaded), dt.time(3)))


def test_units_around_the_start(spark):
    rows = [_sale(1, "a", -28, 4), _sale(2, "a", -29, 8), _sale(3, "a", -1, 2), _sale(4, "a", 0, 5), _sale(5, "a", 27, 1),
            _sale(6, "a", 28, 9), _sale(7, "b", -200, 3), _sale(8, "new", 1, 3), _sale(9, "late", -2, 3, loaded=4),
            (*_sale(10, "a", -1, 7)[:3], " ", *_sale(10, "a", -1, 7)[4:])]
    got = {r.product_id: r for r in demand.forecast_demand(raw_orders(spark, rows), START).collect()}
    assert {p: (r.previous_units, r.actual_units) for p, r in got.items()} == {"a": (6, 6), "b": (0, 0)}
    assert all(r.expected_units >= 0 for r in got.values())
    # Rows that load later change the outcome only.
    more = rows + [_sale(11, "a", -3, 50, loaded=9), _sale(12, "a", 3, 50)]
    again = {r.product_id: r for r in demand.forecast_demand(raw_orders(spark, more), START).collect()}
    assert {p: r.expected_units for p, r in again.items()} == {p: r.expected_units for p, r in got.items()}
    assert again["a"].actual_units == 56


def test_without_past_months_the_last_one_is_repeated(spark):
    got = demand.forecast_demand(raw_orders(spark, [_sale(1, "a", -3, 4)]), START).collect()
    assert [tuple(r) for r in got] == [("a", 4, 4.0, 0)]
    assert demand.forecast_demand(raw_orders(spark, []), START).count() == 0


@pytest.mark.parametrize("start", [dt.date(2026, 6, 3), dt.date(2026, 3, 1), dt.date(2025, 12, 1)])
def test_held_out_error_is_below_repeating_last_month(spark, sf001, start):
    rows = demand.forecast_demand(read_raw_orders(spark, sf001), start)
    ours, naive = rows.agg(F.sum(F.abs(F.col("expected_units") - F.col("actual_units"))),
                           F.sum(F.abs(F.col("previous_units") - F.col("actual_units")))).first()
    print(start, ours, naive)
    assert ours < naive
