"""Revenue at each day's exchange rates, next to the mart at static rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.functions.money import RATE_TYPE, cents_to_usd, to_cents
from martcraft.operators.asof import join_last_observed
from martcraft.plans import enrich, staging
from martcraft.plans.marts import completed_lines

HOME_CURRENCY = "USD"


def revenue_at_daily_rates(raw_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Completed revenue per order date, each line converted at the rate of its day.

    ``rates`` is a table (currency, rate_date, rate) of USD per unit, with gaps on days
    without trading: the latest rate on or before a day holds.  Lines without a rate count as
    lines without revenue.  ``fx_effect_usd`` is what the daily rates change against the
    static ones of the daily revenue mart.
    """
    lines = completed_lines(enrich.revenue_lines(staging.stage_orders(raw_orders))).select(
        "order_id", "order_date", "currency", "quantity", "unit_price_exact", "line_revenue_cents")
    foreign = rates.select(F.col("currency"), "rate_date", F.col("rate").cast(RATE_TYPE).alias("rate"))
    rated = join_last_observed(lines, "order_date", "currency", foreign, "rate_date", "rate")
    rate = F.when(F.col("currency") == HOME_CURRENCY, F.lit(1).cast(RATE_TYPE)).otherwise(F.col("rate"))
    amount = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price_exact") * rate
    per_day = rated.withColumn("cents", to_cents(amount)).groupBy(F.col("order_date").alias("date_day")).agg(
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("order_lines"),
        F.sum("cents").alias("at_daily_rates"), F.sum("line_revenue_cents").alias("at_static_rates"))
    return per_day.select("date_day", "orders", "order_lines", cents_to_usd("at_daily_rates").alias("revenue_usd"),
                          cents_to_usd(F.col("at_daily_rates") - F.col("at_static_rates")).alias("fx_effect_usd"))
