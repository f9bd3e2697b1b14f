"""How long refunds take, from the re-sent events of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.functions.parsing import parse_event_time
from martcraft.functions.text import blank_to_null, trimmed_lower
from martcraft.operators.joins import lookup_join
from martcraft.plans.retail import RetailPipeline

UNKNOWN_PRODUCT = "Unknown product"


def refunded_lines(raw_orders: DataFrame) -> DataFrame:
    """(order_line_id, product_id, lag_days) of every line refunded after it was completed.

    A line is completed by its earliest completed event and refunded by the earliest
    refund after that; the refund also names the product.  Refunds are few, so they are joined
    to the first completion of each line, which is combined before the shuffle.
    """
    events = raw_orders.select("order_line_id", parse_event_time("created_at").alias("at"),
                               trimmed_lower("status").alias("status"), blank_to_null("product_id").alias("product_id")) \
        .where(F.col("at").isNotNull())
    completed = events.where(F.col("status") == "completed").groupBy(F.col("order_line_id").alias("line")) \
        .agg(F.min("at").alias("completed_at"))
    refunds = events.where(F.col("status") == "refunded").select("order_line_id", "at", "product_id")
    later = refunds.join(completed, F.col("order_line_id").eqNullSafe(F.col("line")) & (F.col("at") > F.col("completed_at")))
    first = F.min(F.struct("at", F.col("product_id").isNull().alias("missing"), "product_id"))
    return later.groupBy("order_line_id", "completed_at").agg(first.alias("refund")).select(
        "order_line_id", "refund.product_id",
        F.datediff(F.col("refund.at").cast("date"), F.col("completed_at").cast("date")).alias("lag_days"))


def refund_lags(lines: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Least, median, average and greatest lag per category, with an exact median."""
    category = F.coalesce("category", F.lit(UNKNOWN_PRODUCT)).alias("category")
    return lookup_join(lines, stg_products, "product_id", ["category"]).groupBy(category).agg(
        F.count(F.lit(1)).alias("refunded_lines"), F.min("lag_days").alias("min_lag_days"),
        F.median("lag_days").alias("median_lag_days"), F.avg("lag_days").alias("avg_lag_days"),
        F.max("lag_days").alias("max_lag_days"))


def refund_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Days from completion to refund of order lines, per product category."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return refund_lags(refunded_lines(pipe.raw_orders), pipe.stg_products)
