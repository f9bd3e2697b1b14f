"""What catalog price changes did to sales.

A product's units in the four weeks before and after a change are set against the same
ratio for the whole shop, so that a busy season is not mistaken for a good price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.plans.marts import DEFAULT_AS_OF, completed_lines
from martcraft.plans.price_history import listed_prices, price_versions
from martcraft.plans.retail import RetailPipeline
from martcraft.session import stored
from martcraft.sources.raw import read_raw_catalog_extracts

#: Days compared on either side of a change.
SPAN_DAYS = 28


def price_changes(versions: DataFrame) -> DataFrame:
    """(product_id, changed_on, old_price, new_price) for every version that follows another."""
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    return versions.select("product_id", F.col("valid_from").alias("changed_on"),
                           F.lag("price").over(in_order).alias("old_price"), F.col("price").alias("new_price")) \
        .where(F.col("old_price").isNotNull())


def units_per_day(lines: DataFrame) -> DataFrame:
    """(product_id, day, units) of completed lines; lines without a product share a null one."""
    return completed_lines(lines).groupBy("product_id", F.col("created_at").cast("date").alias("day")) \
        .agg(F.sum("quantity").alias("units"))


def _around(distance, units: str):
    """Sums of ``units`` before and from the change on, zero where nothing was sold."""
    return (F.coalesce(F.sum(F.when(distance < 0, F.col(units))), F.lit(0)),
            F.coalesce(F.sum(F.when(distance >= 0, F.col(units))), F.lit(0)))


def effect_of_changes(changes: DataFrame, lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Units before and after each price change, and their uplift over the shop's trend.

    Lines are summed per product and day before they meet the changes, so the best-selling
    product brings one row a day.  Changes whose four weeks are not over by ``as_of`` have
    no units after them yet.
    """
    daily = stored(units_per_day(lines))
    distance = F.datediff("day", "changed_on")
    near = distance.between(-SPAN_DAYS, SPAN_DAYS - 1)

    sold = daily.select(F.col("product_id").alias("_product"), "day", "units")
    before, after = _around(distance, "units")
    own = changes.join(sold, (F.col("product_id") == F.col("_product")) & near, "left") \
        .groupBy("product_id", "changed_on", "old_price", "new_price") \
        .agg(before.alias("units_before"), after.alias("after"))

    # One row per day of sales, sent to each day of change that it lies near to.
    shop = daily.groupBy("day").agg(F.sum("units").alias("units")) \
        .select("day", "units", F.explode(F.sequence(F.lit(1 - SPAN_DAYS), F.lit(SPAN_DAYS))).alias("ahead")) \
        .withColumn("changed_on", F.date_add("day", F.col("ahead")))
    before, after = _around(distance, "units")
    trend = shop.groupBy("changed_on").agg(before.alias("shop_before"), after.alias("shop_after"))

    over = F.date_add("changed_on", SPAN_DAYS) <= F.lit(as_of).cast("date")
    own = own.join(trend, "changed_on", "left").withColumn("units_after", F.when(over, F.col("after")))
    ratio = F.try_divide(F.col("units_after").cast("double"), F.col("units_before").cast("double"))
    shop_ratio = F.try_divide(F.col("shop_after").cast("double"), F.col("shop_before").cast("double"))
    return own.select("product_id", "changed_on", F.col("old_price").cast("double").alias("old_price_usd"),
                      F.col("new_price").cast("double").alias("new_price_usd"), "units_before", "units_after",
                      F.try_divide(ratio, shop_ratio).alias("uplift"))


def price_change_effect(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Effect of every price change in the dated catalog extracts of ``folder``."""
    lines = RetailPipeline.from_folder(spark, folder).stg_orders
    return effect_of_changes(price_changes(price_versions(listed_prices(read_raw_catalog_extracts(spark, folder)))),
                             lines, as_of)
