"""Column expressions: timestamp layouts, price text and exact money rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martcraft.functions.money import cents_to_usd, divide_cents, to_cents
from martcraft.functions.parsing import parse_event_time, parse_iso_date
from martcraft.functions.text import blank_to_null, clean_email, fill_default, is_blank
from martcraft.plans.staging import parse_product_price


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_event_time_layouts(spark):
    values = ["2025-01-02 03:04:05", " 2025-1-2 3:4:5 ", "01/02/2025 10:05", "1/2/2025 7:05",
              "2025-01-02", "2025-1-2", "not-a-date", "2025/13/45 25:99:99", "00/00/0000 00:00",
              "", None, "2025-02-30", "2025-01-02 24:00:00", "2025-01-02T03:04:05"]
    got = _one_column(spark, values, parse_event_time)
    assert got == [dt.datetime(2025, 1, 2, 3, 4, 5), dt.datetime(2025, 1, 2, 3, 4, 5),
                   dt.datetime(2025, 1, 2, 10, 5), dt.datetime(2025, 1, 2, 7, 5),
                   dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 2),
                   None, None, None, None, None, None, None, None]


def test_iso_date(spark):
    got = _one_column(spark, ["2024-06-01", "2024-6-1", "2024-13-01", None], parse_iso_date)
    assert got == [dt.date(2024, 6, 1), dt.date(2024, 6, 1), None, None]


def test_price_text(spark):
    got = _one_column(spark, ["$1,299.99", "1003.30", " 12.50", "$5.00", "abc"],
                      lambda c: parse_product_price(c).cast("double"))
    assert got == [1299.99, 1003.30, 12.50, 5.00, None]


def test_text_cleaning(spark):
    # The email address is made up for the test.
    assert _one_column(spark, ["  a ", "   ", "", None], blank_to_null) == ["a", None, None, None]
    assert _one_column(spark, [" AVA@Example.com ", " ", None], clean_email) == [
        "ava@example.com", None, None]
    assert _one_column(spark, [" us ", "", None], lambda c: fill_default(c, "Unknown")) == [
        "us", "Unknown", "Unknown"]
    assert _one_column(spark, [" ", "x", None], is_blank) == [True, False, True]


def test_cents_round_half_away_from_zero(spark):
    values = ["0.005", "0.015", "-0.005", "2.675", "12.524999", "-12.525"]
    got = _one_column(spark, values, lambda c: to_cents(c.cast("decimal(18,6)")))
    assert got == [1, 2, -1, 268, 1252, -1253]


def test_divide_cents_exact(spark):
    df = spark.createDataFrame([(5010, 4), (-5010, 4), (1, 3), (5, 2), (7, 0), (None, 2)],
                               "s long, n long")
    got = [r[0] for r in df.select(divide_cents("s", "n")).collect()]
    assert got == [1253, -1253, 0, 3, None, None]
    usd = [r[0] for r in df.select(cents_to_usd("s")).collect()]
    assert usd[0] == 50.10
