"""Closed months keep what they reported; later corrections go to the month that is open.

The order rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from helpers import raw_orders
from martcraft.plans.ledger import RevenueLedger

JANUARY, FEBRUARY, MARCH = (dt.date(2025, month, 1) for month in (1, 2, 3))


def _row(line, price, at, loaded, status="completed", currency="USD"):
    return (line, f"O-{line}", "C", "P", "1", price, currency, status, at, dt.datetime.fromisoformat(loaded))


def _entries(ledger):
    return {(r.posting_month, r.order_month): (r.lines_change, r.revenue_change_usd) for r in ledger.collect()}


def test_corrections_are_posted_where_they_load(spark, tmp_path):
    rows = [_row("1", "10.00", "2025-01-05", "2025-01-06 03:00:00"),
            _row("2", "5.00", "2025-01-31", "2025-02-01 03:00:00"),  # loads at the very close of January
            _row("3", "7.00", "2025-01-31", "2025-02-01 03:00:01"),  # a second late
            _row("1", "10.00", "2025-02-02", "2025-02-03 03:00:00"),  # the line moves to February
            _row("4", "1.00", "2025-01-09", "2025-01-10 03:00:00", currency="JPY")]
    ledger = RevenueLedger(spark, str(tmp_path / "ledger"))
    january = {(JANUARY, JANUARY): (3, 15.0)}
    assert _entries(ledger.close(raw_orders(spark, rows), through=dt.date(2025, 1, 20))) == january
    expected = january | {(FEBRUARY, JANUARY): (0, -3.0), (FEBRUARY, FEBRUARY): (1, 10.0)}
    assert _entries(ledger.close(raw_orders(spark, rows))) == expected
    at_once = RevenueLedger(spark, str(tmp_path / "at_once"))
    assert _entries(at_once.close(raw_orders(spark, rows + rows))) == expected

    # A row delivered with an old load time, after February was closed.
    rows.append(_row("5", "2.00", "2025-01-07", "2025-01-08 03:00:00"))
    assert _entries(ledger.close(raw_orders(spark, rows))) == expected
    rows.append(_row("2", "5.00", "2025-03-01", "2025-03-02 03:00:00", status="refunded"))
    assert _entries(ledger.close(raw_orders(spark, rows))) == expected | {(MARCH, JANUARY): (0, -3.0)}
    assert ledger.closed_through() == MARCH


def test_nothing_to_close(spark, tmp_path):
    ledger = RevenueLedger(spark, str(tmp_path / "ledger"))
    assert ledger.close(raw_orders(spark, [])).count() == 0 and ledger.closed_through() is None
