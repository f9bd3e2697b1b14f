"""Exact money arithmetic.

Prices are read as decimals, so products and sums never depend on the order
in which partitions are combined.  Revenue is carried as whole cents in a
``long`` once it has been rounded per line: sums of cents are exact, cheap
primitive additions, and they convert to the published ``double`` with a
single correctly rounded division.  Rounding is half away from zero
throughout (Spark's ``round`` on decimals).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martcraft.functions.text import col

# Prices and rates keep six decimals; with ten digits of quantity their product still fits
# an exact decimal, so nothing is rounded before the cents.
PRICE_TYPE = "decimal(16,6)"
RATE_TYPE = "decimal(10,6)"

# Static conversion rates into USD per unit of the line's currency.
USD_RATES = {"USD": "1.00", "EUR": "1.08", "GBP": "1.27"}


def read_price(c: str | Column) -> Column:
    """Price text as an exact decimal; unreadable text gives NULL."""
    return col(c).try_cast(PRICE_TYPE)


def usd_rate(currency: str | Column, rates: dict[str, str] | None = None) -> Column:
    """Conversion rate for a staged currency code, NULL for any other code."""
    rates = rates or USD_RATES
    cur = col(currency)
    expr = None
    for code, rate in rates.items():
        lit = F.lit(rate).cast(RATE_TYPE)
        expr = F.when(cur == code, lit) if expr is None else expr.when(cur == code, lit)
    return expr


def convert_to_usd(amount: str | Column, currency: str | Column,
                   rates: dict[str, str] | None = None) -> Column:
    """``amount * rate`` exactly (no rounding); NULL for an unknown currency."""
    return col(amount) * usd_rate(currency, rates)


def round_cents(amount: str | Column) -> Column:
    """Round an exact decimal amount to cents, halves away from zero."""
    return F.round(col(amount), 2)


def to_cents(amount: str | Column) -> Column:
    """An exact decimal amount rounded to cents, as a whole number of cents."""
    return (F.round(col(amount), 2) * F.lit(100)).cast("long")


def cents_to_usd(cents: str | Column) -> Column:
    """Whole cents as a ``double`` amount (one correctly rounded division)."""
    return col(cents).cast("double") / F.lit(100.0)


def divide_cents(cents: str | Column, n: str | Column) -> Column:
    """``cents / n`` rounded to a whole cent, halves away from zero.

    Integer arithmetic keeps the result exact for any divisor; NULL when the
    divisor is not positive or the amount is NULL.
    """
    s = col(cents).cast("long")
    d = col(n).cast("long")
    two = F.lit(2).cast("long")
    quotient = F.call_function("div", two * F.abs(s) + d, two * d)
    return F.when(d > 0, F.signum(s).cast("long") * quotient)


def sum_cents(cents: str | Column) -> Column:
    """Sum of cents, NULLs ignored, NULL when every value is NULL."""
    return F.sum(col(cents))
