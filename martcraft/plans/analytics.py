"""Revenue analyses built on the enriched order lines and the marts.

Each analysis is a distributed aggregation.  Where a customer's many lines
must meet one customer row (cohorts, first-purchase days), lines are first
reduced to one row per customer and order, so the join sees orders rather
than lines and a hot customer arrives pre-aggregated.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.functions.money import cents_to_usd
from martcraft.operators.calendar import month_start, months_between_starts, trailing_window
from martcraft.operators.ranking import global_positions
from martcraft.operators.rollups import count_if, distinct_with_nulls
from martcraft.plans.marts import attributable_lines, completed_lines, daily_revenue_cents
from martcraft.plans.retail import RetailPipeline, ensure_checkpoints

TOP_CUSTOMERS = 100
TOP_PRODUCTS = 20
CONCENTRATION_SHARES = (0.01, 0.1, 0.5)
ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)
# First and last month end of the order window for the lifetime-value history.
MONTH_END_FIRST = dt.date(2025, 1, 31)
MONTH_END_LAST = dt.date(2026, 6, 30)


def _revenue(cents: str = "revenue_cents") -> F.Column:
    return cents_to_usd(cents)


def _grouped_revenue(lines: DataFrame, keys) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.sum("line_revenue_cents").alias("revenue_cents"))


# --------------------------------------------------------------------------- customers

def top_customers(clv: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``n`` highest lifetime revenues (a distributed top-k), ranked 1..n."""
    ranked = (clv.where(F.col("revenue_cents").isNotNull())
              .orderBy(F.col("revenue_cents").desc(), F.col("customer_id").asc())
              .limit(n))
    # The window runs over the k rows the top-k returns.
    order = Window.orderBy(F.col("revenue_cents").desc(), F.col("customer_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "customer_id", "country",
        "total_orders", "lifetime_revenue_usd", "days_since_last_order")


def revenue_concentration(clv: DataFrame, shares=CONCENTRATION_SHARES) -> DataFrame:
    """Share of attributable revenue earned by the top 1%, 10% and 50% of customers.

    Customers are numbered by a distributed global ranking; the customer count
    (one number) then fixes each slice, and a single aggregation sums them.
    """
    spark = clv.sparkSession
    valued = clv.where(F.col("revenue_cents").isNotNull()).select("customer_id", "revenue_cents")
    positioned = global_positions(valued, [F.col("revenue_cents").desc(),
                                           F.col("customer_id").asc()])
    n = positioned.count()
    schema = "top_share double, customers bigint, revenue_usd double, revenue_share double"
    if n == 0:
        return spark.createDataFrame([], schema)
    sizes = {float(s): math.ceil(float(s) * n) for s in shares}
    sums = positioned.agg(
        F.sum("revenue_cents").alias("total_cents"),
        *[F.sum(F.when(F.col("position") <= k, F.col("revenue_cents"))).alias(f"top_{i}")
          for i, k in enumerate(sizes.values())])
    rows = [F.struct(F.lit(s).alias("top_share"), F.lit(k).cast("long").alias("customers"),
                     F.col(f"top_{i}").alias("top_cents"))
            for i, (s, k) in enumerate(sizes.items())]
    out = sums.select("total_cents", F.explode(F.array(*rows)).alias("r")).select("r.*",
                                                                                   "total_cents")
    return out.select(
        "top_share", "customers", _revenue("top_cents").alias("revenue_usd"),
        F.try_divide(F.col("top_cents").cast("double"),
                     F.col("total_cents").cast("double")).alias("revenue_share"))


def customer_orders(lines: DataFrame) -> DataFrame:
    """One row per customer, order and day: revenue cents and line count."""
    return lines.groupBy("customer_id", "order_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_revenue_cents").alias("revenue_cents"))


def cohort_retention(order_lines: DataFrame, stg_customers: DataFrame) -> DataFrame:
    lines = attributable_lines(order_lines).select("customer_id", "order_id", "order_date", "line_revenue_cents")
    customers = stg_customers.select("customer_id",
                                     month_start("signup_date").alias("cohort_month"))
    joined = lines.join(customers, "customer_id", "inner").withColumn(
        "month_offset", months_between_starts(month_start("order_date"), F.col("cohort_month")))
    # Dealt by order, or one task would hold all orders of the largest customer.
    per_order = joined.repartition("order_id").groupBy("customer_id", "order_id", "cohort_month", "month_offset") \
        .agg(F.sum("line_revenue_cents").alias("revenue_cents"))
    activity = per_order.groupBy("cohort_month", "month_offset").agg(
        F.countDistinct("customer_id").cast("long").alias("active_customers"),
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.sum("revenue_cents").alias("revenue_cents"))
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return activity.join(sizes, "cohort_month", "left").select(
        "cohort_month", "month_offset", "active_customers", "orders",
        _revenue().alias("revenue_usd"), "cohort_size")


def new_vs_returning(order_lines: DataFrame) -> DataFrame:
    # Dealt by order and joined by day, or one task would hold all orders of the largest customer.
    lines = attributable_lines(order_lines).select("customer_id", "order_id", "order_date", "line_revenue_cents")
    per_order = customer_orders(lines.repartition("order_id"))
    first_day = per_order.groupBy("customer_id").agg(F.min("order_date").alias("order_date")) \
        .withColumn("segment", F.lit("new"))
    tagged = per_order.join(first_day, ["customer_id", "order_date"], "left") \
        .withColumn("segment", F.coalesce("segment", F.lit("returning")))
    return tagged.groupBy("order_date", "segment").agg(
        F.countDistinct("customer_id").cast("long").alias("customers"),
        F.countDistinct("order_id").cast("long").alias("orders"),
        _revenue(F.sum("revenue_cents")).alias("revenue_usd"))


def order_consistency(order_lines: DataFrame) -> DataFrame:
    per_order = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.countDistinct("order_date").cast("long").alias("dates"),
        distinct_with_nulls("customer_id").alias("customers"),
        distinct_with_nulls("status").alias("statuses"))
    return per_order.where((F.col("dates") > 1) | (F.col("customers") > 1)
                           | (F.col("statuses") > 1))


def clv_month_ends(order_lines: DataFrame, first_end=MONTH_END_FIRST,
                   last_end=MONTH_END_LAST) -> DataFrame:
    """Each customer's lifetime value as it stood at every month end of the window."""
    last = F.lit(last_end).cast("date")
    first = F.lit(first_end).cast("date")
    lines = attributable_lines(order_lines).where(F.col("order_date") <= last)

    def month_end_of(c):
        return F.greatest(F.last_day(c), first)

    activity = lines.groupBy("customer_id", month_end_of(F.col("order_date")).alias("month_end")) \
        .agg(F.sum("line_revenue_cents").alias("revenue_cents"),
             F.max("order_date").alias("last_date"))
    # An order counts from the month end after its first line.
    new_orders = (lines.groupBy("customer_id", "order_id")
                  .agg(F.min("order_date").alias("first_date"))
                  .groupBy("customer_id", month_end_of(F.col("first_date")).alias("month_end"))
                  .agg(F.count(F.lit(1)).alias("new_orders")))
    starts = activity.groupBy("customer_id").agg(F.min("month_end").alias("first_month_end"))
    month_ends = F.transform(
        F.sequence(F.trunc("first_month_end", "month"), F.trunc(last, "month"),
                   F.expr("INTERVAL 1 MONTH")),
        lambda m: F.last_day(m))
    dense = starts.select("customer_id", F.explode(month_ends).alias("month_end"))
    joined = (dense.join(activity, ["customer_id", "month_end"], "left")
              .join(new_orders, ["customer_id", "month_end"], "left"))
    # Per customer at most one row per month end of the window: a bounded partition.
    running = Window.partitionBy("customer_id").orderBy("month_end") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "month_end", "customer_id",
        F.coalesce(F.sum("new_orders").over(running), F.lit(0)).cast("long").alias("total_orders"),
        _revenue(F.sum("revenue_cents").over(running)).alias("lifetime_revenue_usd"),
        F.datediff("month_end", F.max("last_date").over(running)).cast("long")
        .alias("days_since_last_order"))


# Recency bands of the activity segments, in days since the last order.
ACTIVE_MAX_DAYS = 90
LAPSING_MAX_DAYS = 180


def activity_segments(month_end_history: DataFrame) -> DataFrame:
    """Customers per month end and recency band: active (ordered within 90 days),
    lapsing (91 to 180) or churned (more), with their lifetime revenue."""
    days = F.col("days_since_last_order")
    segment = (F.when(days <= ACTIVE_MAX_DAYS, F.lit("active"))
               .when(days <= LAPSING_MAX_DAYS, F.lit("lapsing"))
               .otherwise(F.lit("churned")))
    out = month_end_history.withColumn("segment", segment).groupBy("month_end", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        _revenue(F.sum(F.round(F.col("lifetime_revenue_usd") * 100).cast("long"))).alias("lifetime_revenue_usd"))
    return out


# --------------------------------------------------------------------------- revenue views

def revenue_by_current_country(order_lines: DataFrame) -> DataFrame:
    lines = completed_lines(order_lines).withColumn(
        "country", F.when(F.col("is_orphan_order"), F.lit("Unattributed"))
        .otherwise(F.col("customer_country")))
    out = _grouped_revenue(lines, [month_start("order_date").alias("month"), "country"])
    return out.select("month", "country", "lines", "orders", _revenue().alias("revenue_usd"))


def revenue_by_category(order_lines: DataFrame) -> DataFrame:
    lines = completed_lines(order_lines).withColumn(
        "category", F.coalesce(F.col("product_category"), F.lit("Unknown product")))
    out = lines.groupBy(month_start("order_date").alias("month"), "category").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_revenue_cents").alias("revenue_cents"))
    return out.select("month", "category", "lines", "units", _revenue().alias("revenue_usd"))


def product_sales(order_lines: DataFrame) -> DataFrame:
    out = completed_lines(order_lines).groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.max("product_category").alias("product_category"),
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_revenue_cents").alias("revenue_cents"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return out.select("product_id", "product_name", "product_category", "orders", "lines",
                      "units", _revenue().alias("revenue_usd"), "first_order_date",
                      "last_order_date")


def status_mix(order_lines: DataFrame) -> DataFrame:
    out = _grouped_revenue(order_lines, ["order_date", "status"])
    return out.select("order_date", "status", "lines", "orders", _revenue().alias("revenue_usd"))


def currency_mix(order_lines: DataFrame) -> DataFrame:
    local = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price_exact")
    out = completed_lines(order_lines).groupBy("order_date", "currency").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.round(F.sum(local), 2).cast("double").alias("local_amount"),
        F.sum("line_revenue_cents").alias("revenue_cents"))
    return out.select("order_date", "currency", "lines", "local_amount",
                      _revenue().alias("revenue_usd"))


def monthly_trend(daily_rollup: DataFrame) -> DataFrame:
    """Monthly revenue from the daily mart with growth against the previous month."""
    months = daily_rollup.groupBy(month_start("date_day").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue_cents").alias("revenue_cents")).withColumn("revenue_usd", _revenue())
    previous = months.select(F.add_months("month", 1).alias("month"),
                             F.col("revenue_usd").alias("prev_revenue_usd"))
    out = months.join(previous, "month", "left")
    growth = F.when(F.col("prev_revenue_usd") != 0,
                    F.col("revenue_usd") / F.col("prev_revenue_usd") - F.lit(1.0))
    return out.select("month", "days", "orders", "revenue_usd", "prev_revenue_usd",
                      growth.alias("growth"))


def rolling_revenue(daily_rollup: DataFrame, days: int = 28) -> DataFrame:
    window = trailing_window(daily_rollup, "date_day", 0, days - 1, [
        F.sum("revenue_cents").alias("cents_28d"),
        F.count(F.lit(1)).cast("long").alias("days_28d")])
    out = daily_rollup.join(window, "date_day", "left")
    return out.select("date_day", _revenue().alias("revenue_usd"),
                      _revenue("cents_28d").alias("revenue_28d"), "days_28d")


def refund_cancel_rates(order_lines: DataFrame) -> DataFrame:
    status = F.col("status")
    lines = (order_lines.where(status.isin("completed", "cancelled", "refunded"))
             .withColumn("category", F.coalesce(F.col("product_category"),
                                                F.lit("Unknown product"))))
    out = lines.groupBy("category").agg(
        count_if(status == "completed").cast("long").alias("completed_lines"),
        count_if(status == "cancelled").cast("long").alias("cancelled_lines"),
        count_if(status == "refunded").cast("long").alias("refunded_lines"),
        F.sum(F.when(status == "refunded", F.col("line_revenue_cents"))).alias("refunded_cents"))
    c, x, r = (F.col("completed_lines").cast("double"), F.col("cancelled_lines").cast("double"),
               F.col("refunded_lines").cast("double"))
    return out.select("category", "completed_lines", "cancelled_lines", "refunded_lines",
                      F.try_divide(r, c + r).alias("refund_rate"),
                      F.try_divide(x, c + x + r).alias("cancel_rate"),
                      _revenue("refunded_cents").alias("refunded_revenue_usd"))


def price_drift(order_lines: DataFrame, stg_products: DataFrame) -> DataFrame:
    paid = (completed_lines(order_lines).where(F.col("unit_price_usd_exact").isNotNull())
            .groupBy("product_id").agg(
                F.count(F.lit(1)).cast("long").alias("lines"),
                F.sum("unit_price_usd_exact").alias("_paid_sum")))
    catalog = stg_products.select("product_id", F.col("price_exact").alias("_catalog"))
    out = paid.join(catalog, "product_id", "inner")
    avg = (F.col("_paid_sum").cast("double") / F.col("lines").cast("double"))
    return out.select("product_id", "lines", avg.alias("avg_line_price_usd"),
                      F.col("_catalog").cast("double").alias("catalog_price_usd"),
                      F.when(F.col("_catalog") != 0,
                             avg / F.col("_catalog").cast("double")).alias("ratio"))


# --------------------------------------------------------------------------- approximate

def approx_customers_by_day(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per day: fixed-size sketches merged map-side."""
    return completed_lines(order_lines).groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))


def approx_order_value_quantiles(order_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month, approximate quantiles of order value (bounded-size quantile sketches)."""
    orders = (completed_lines(order_lines)
              .groupBy(month_start("order_date").alias("month"), "order_id")
              .agg(F.sum("line_revenue_cents").alias("value_cents"))
              .where(F.col("value_cents").isNotNull()))
    qs = list(ORDER_VALUE_QUANTILES)
    per_month = orders.groupBy("month").agg(
        F.percentile_approx("value_cents", qs, accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values"))
    return per_month.select("month", F.explode(pairs).alias("p")).select(
        "month", F.col("p.q").cast("double").alias("q"),
        cents_to_usd(F.col("p.values")).alias("value"))


def top_products(order_lines: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Best-selling products by completed lines: a map-side combined count and a
    distributed top-k, exact and within any heavy-hitter error bound."""
    counts = completed_lines(order_lines).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"))
    return counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(n)


# --------------------------------------------------------------------------- jobs

def top_customers_by_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred customers with the highest lifetime revenue."""
    return top_customers(RetailPipeline.from_folder(spark, folder).customer_lifetime_value)


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of attributable revenue earned by the top 1%, 10% and 50% of customers."""
    ensure_checkpoints(spark, folder)
    return revenue_concentration(RetailPipeline.from_folder(spark, folder).customer_lifetime_value)


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers, orders and revenue per signup-month cohort and month offset."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return cohort_retention(pipe.customer_lines, pipe.stg_customers)


def new_vs_returning_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue from first-time against returning customers."""
    return new_vs_returning(RetailPipeline.from_folder(spark, folder).customer_lines)


def order_consistency_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines disagree on day, customer or status."""
    return order_consistency(RetailPipeline.from_folder(spark, folder).revenue_lines)


def clv_month_end_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders, revenue and recency at every month end."""
    return clv_month_ends(RetailPipeline.from_folder(spark, folder).customer_lines)


def customer_activity_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Active, lapsing and churned customers at every month end."""
    return activity_segments(clv_month_ends(RetailPipeline.from_folder(spark, folder).customer_lines))


def revenue_by_country_current(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly completed revenue by the customer's current country."""
    return revenue_by_current_country(RetailPipeline.from_folder(spark, folder).customer_lines)


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly completed revenue and units per product category."""
    return revenue_by_category(RetailPipeline.from_folder(spark, folder).product_lines)


def product_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units, revenue and first and last sale per product."""
    return product_sales(RetailPipeline.from_folder(spark, folder).product_lines)


def status_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lines, orders and revenue per order status."""
    return status_mix(RetailPipeline.from_folder(spark, folder).revenue_lines)


def currency_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily completed sales per original currency, in local money and in USD."""
    return currency_mix(RetailPipeline.from_folder(spark, folder).revenue_lines)


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with month-over-month growth."""
    return monthly_trend(daily_revenue_cents(RetailPipeline.from_folder(spark, folder).revenue_lines))


def rolling_28_day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 28-calendar-day revenue for every day of the daily mart."""
    return rolling_revenue(daily_revenue_cents(RetailPipeline.from_folder(spark, folder).revenue_lines))


def refund_and_cancel_rates_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Refund and cancellation rates and refunded revenue per category."""
    return refund_cancel_rates(RetailPipeline.from_folder(spark, folder).product_lines)


def catalog_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Average paid USD price per product against its catalog price."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return price_drift(pipe.product_lines, pipe.stg_products)


def approx_distinct_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buying customers per day."""
    return approx_customers_by_day(RetailPipeline.from_folder(spark, folder).revenue_lines)


def approx_order_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    return approx_order_value_quantiles(RetailPipeline.from_folder(spark, folder).revenue_lines)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Best-selling products by completed line count."""
    return top_products(RetailPipeline.from_folder(spark, folder).revenue_lines)
