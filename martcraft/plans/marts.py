"""Revenue marts built from the enriched order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft import schemas
from martcraft.functions.money import cents_to_usd
from martcraft.operators.rollups import average_order_value, revenue_rollup

# The reporting date of the delivered extracts: the day after the last complete
# order day plus the nightly load.  Jobs take it as a parameter.
DEFAULT_AS_OF = dt.date(2026, 7, 2)

COMPLETED = "completed"


def completed_lines(order_lines: DataFrame) -> DataFrame:
    """Recognised revenue: completed lines only (refunds are excluded, not subtracted)."""
    return order_lines.where(F.col("status") == COMPLETED)


def attributable_lines(order_lines: DataFrame) -> DataFrame:
    """Completed lines that a current customer account claims."""
    return completed_lines(order_lines).where(~F.col("is_orphan_order"))


def daily_revenue_cents(order_lines: DataFrame) -> DataFrame:
    """Per order date: distinct orders, lines and revenue in whole cents."""
    return revenue_rollup(completed_lines(order_lines), [F.col("order_date").alias("date_day")])


def publish_daily(rollup: DataFrame) -> DataFrame:
    return rollup.select(
        "date_day",
        F.col("orders").cast("long").alias("orders"),
        F.col("order_lines").cast("long").alias("order_lines"),
        cents_to_usd("revenue_cents").alias("revenue_usd"),
        average_order_value("revenue_cents", "orders").alias("avg_order_value_usd"),
    )


def daily_revenue(order_lines: DataFrame) -> DataFrame:
    """Daily completed revenue, orphans included, in ascending day order."""
    return publish_daily(daily_revenue_cents(order_lines)).orderBy("date_day")


def customer_rollup_cents(lines: DataFrame, as_of) -> DataFrame:
    """Per customer: first/last order date, distinct orders, revenue cents, recency."""
    return (lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("line_revenue_cents").alias("revenue_cents"),
    ).withColumn("days_since_last_order",
                 F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).cast("long")))


def customer_lifetime_value(order_lines: DataFrame, stg_customers: DataFrame,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime value per customer from completed, attributable lines.

    The rollup is computed before the join (one row per customer), so the
    join never sees order-line volume, and it drops the lines no customer claims.
    Stored customer ids compress to a small part of their size in memory, for which
    Spark would hand all customers to every task; the merge deals them out instead.
    """
    rollup = customer_rollup_cents(completed_lines(order_lines), as_of)
    customers = stg_customers.select("customer_id", "email", "country", "signup_date")
    joined = customers.hint("merge").join(rollup, "customer_id", "inner")
    return joined.select(
        "customer_id", "email", "country", "signup_date", "first_order_date", "last_order_date",
        F.col("total_orders").cast("long").alias("total_orders"),
        cents_to_usd("revenue_cents").alias("lifetime_revenue_usd"),
        average_order_value("revenue_cents", "total_orders").alias("avg_order_value_usd"),
        "days_since_last_order",
        "revenue_cents",
    )
