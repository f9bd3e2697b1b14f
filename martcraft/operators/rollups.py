"""Aggregation building blocks.

Revenue is summed in whole cents (see ``martcraft.functions.money``); every
rollup here is a plain ``groupBy().agg()`` so that Spark combines map-side
before the shuffle, which also tames hot keys.  Distinct counts stay exact:
Spark plans a single ``count(DISTINCT x)`` as an aggregation on ``(keys, x)``
first, so one hot group is spread over many tasks before its final count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.functions.money import cents_to_usd, divide_cents


def revenue_rollup(lines: DataFrame, keys: Sequence[str | Column], cents: str = "line_revenue_cents",
                   order_id: str = "order_id", extra: Sequence[Column] = ()) -> DataFrame:
    """Per group: distinct orders, line count and revenue in cents (NULL if all NULL)."""
    return lines.groupBy(*keys).agg(
        F.countDistinct(order_id).alias("orders"),
        F.count(F.lit(1)).alias("order_lines"),
        F.sum(cents).alias("revenue_cents"),
        *extra,
    )


def average_order_value(revenue_cents: str, orders: str) -> Column:
    """Revenue per order in USD, rounded to cents half away from zero."""
    return cents_to_usd(divide_cents(revenue_cents, orders))


def conditional_rate(predicate: Column) -> Column:
    """Share of rows meeting ``predicate``: NULL on empty input."""
    return F.avg(F.when(predicate, F.lit(1.0)).otherwise(F.lit(0.0)))


def count_if(predicate: Column) -> Column:
    return F.count(F.when(predicate, F.lit(1)))


def distinct_with_nulls(c: str) -> Column:
    """Distinct values of ``c`` where a NULL counts as one more value."""
    return (F.countDistinct(F.col(c))
            + F.max(F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)))).cast("long")
