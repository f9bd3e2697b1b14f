"""Jobs of the core pipeline: staging, enrichment and the two marts.

Every job takes a session and the folder holding the raw extract tables and
returns the published relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martcraft import schemas
from martcraft.plans.marts import DEFAULT_AS_OF
from martcraft.plans.retail import RetailPipeline, workspace
from martcraft.sources.tables import overwrite_table


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order lines: newest copy per line, validated, prices converted to USD.

    Published as the staging view ``stg_orders``.
    """
    df = RetailPipeline.from_folder(spark, folder).published()["stg_orders"]
    df.createOrReplaceTempView("stg_orders")
    return df


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers from the CRM extracts, duplicate emails merged (view ``stg_customers``)."""
    df = RetailPipeline.from_folder(spark, folder).published()["stg_customers"]
    df.createOrReplaceTempView("stg_customers")
    return df


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean catalog, one row per product at its highest price (view ``stg_products``)."""
    df = RetailPipeline.from_folder(spark, folder).published()["stg_products"]
    df.createOrReplaceTempView("stg_products")
    return df


def enrich_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines with USD revenue, customer country, product attributes and orphan flag
    (view ``int_order_lines``)."""
    df = RetailPipeline.from_folder(spark, folder).published()["int_order_lines"]
    df.createOrReplaceTempView("int_order_lines")
    return df


def daily_revenue_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the daily revenue mart (full rebuild); rows in ascending day."""
    mart = RetailPipeline.from_folder(spark, folder).daily_revenue
    stored = overwrite_table(mart.select(*schemas.DAILY_REVENUE_COLUMNS),
                             workspace(spark, folder, "mart_daily_revenue"))
    return stored.orderBy("date_day")


def customer_lifetime_value_mart(spark: SparkSession, folder: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store the customer lifetime value mart (full rebuild)."""
    mart = RetailPipeline.from_folder(spark, folder, as_of=as_of).customer_lifetime_value
    return overwrite_table(mart.select(*schemas.CLV_COLUMNS),
                           workspace(spark, folder, "mart_customer_lifetime_value"))
