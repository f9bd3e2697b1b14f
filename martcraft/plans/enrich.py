"""Enrichment: staged order lines joined to current customers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.functions.money import cents_to_usd, to_cents
from martcraft.operators.joins import lookup_join

CUSTOMER_MATCHED = "_customer_matched"


def revenue_lines(stg_orders: DataFrame) -> DataFrame:
    """Staged lines with order date and exact line revenue, before any lookup.

    The daily mart needs nothing else (orphans count and each line's own price
    is used), so it is built from these without joining the dimensions.
    """
    cents = to_cents(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price_usd_exact"))
    return (stg_orders.withColumn("order_date", F.col("created_at").cast("date"))
            .withColumn("line_revenue_cents", cents))


def customer_lines(lines: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Revenue lines with the customer's country; a line is an orphan when no current
    customer has exactly its customer_id."""
    matched = lookup_join(lines, stg_customers, "customer_id", ["country"],
                          rename={"country": "customer_country"}, match_flag=CUSTOMER_MATCHED)
    return matched.withColumn("is_orphan_order", ~F.col(CUSTOMER_MATCHED)).drop(CUSTOMER_MATCHED)


def product_lines(lines: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Revenue lines with the category and name of their catalog product."""
    return lookup_join(lines, stg_products, "product_id", ["category", "product_name"],
                       rename={"category": "product_category"})


def enrich_order_lines(stg_orders: DataFrame, stg_customers: DataFrame,
                       stg_products: DataFrame) -> DataFrame:
    """One row per staged line of any status, with revenue and dimension attributes.

    Line revenue is ``quantity * unit_price_usd`` computed exactly and rounded
    to cents; it is carried as whole cents (``line_revenue_cents``) for the
    marts and as a ``double`` for publication.  What follows from other columns is
    added after the joins, so that they do not shuffle it.
    """
    lines = stg_orders.select("order_line_id", "order_id", "created_at", "customer_id", "product_id", "quantity",
                              "unit_price_usd_exact", "unit_price_exact", "currency", "status")
    return revenue_lines(product_lines(customer_lines(lines, stg_customers), stg_products)) \
        .withColumn("unit_price_usd", F.col("unit_price_usd_exact").cast("double")) \
        .withColumn("line_revenue_usd", cents_to_usd("line_revenue_cents"))
