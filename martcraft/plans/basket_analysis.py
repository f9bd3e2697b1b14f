"""Products bought together, with how much more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.operators.baskets import count_pairs
from martcraft.plans.marts import completed_lines
from martcraft.plans.retail import RetailPipeline
from martcraft.session import stored


def bought_together(stg_orders: DataFrame) -> DataFrame:
    """One row per pair of products that share a completed order.

    ``lift`` is 1 where two products meet as often as independent ones would.
    """
    bought = stored(completed_lines(stg_orders).where(F.col("product_id").isNotNull())
                    .select("order_id", "product_id").distinct())
    orders = bought.select(F.countDistinct("order_id")).first()[0]
    holding = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    side_a = holding.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a"))
    side_b = holding.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b"))
    pairs = count_pairs(bought, "order_id", "product_id").toDF("product_a", "product_b", "orders_together")
    return pairs.join(side_a, "product_a").join(side_b, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        ((F.col("orders_together") * F.lit(orders)).cast("double")
         / (F.col("orders_a") * F.col("orders_b")).cast("double")).alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Basket analysis of all completed orders in ``folder``."""
    return bought_together(RetailPipeline.from_folder(spark, folder).stg_orders)
