"""The retail pipeline as one lazily built object.

``RetailPipeline`` wires staging, enrichment and the marts together.  Each
layer is a lazy DataFrame built once per object, so analyses that need several
layers share one logical plan; ``materialize`` cuts the lineage of the
enriched lines into the cluster's checkpoint folder when many jobs reuse them.
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martcraft import schemas
from martcraft.plans import enrich, marts, staging
from martcraft.session import checkpoint_dir, prepare_session, stored, warehouse_dir
from martcraft.sources.raw import read_raw_customers, read_raw_orders, read_raw_products


class RetailPipeline:
    def __init__(self, spark: SparkSession, raw_orders: DataFrame, raw_customers: DataFrame,
                 raw_products: DataFrame, as_of=marts.DEFAULT_AS_OF):
        self.spark = prepare_session(spark)
        self.raw_orders = raw_orders
        self.raw_customers = raw_customers
        self.raw_products = raw_products
        self.as_of = as_of

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> RetailPipeline:
        prepare_session(spark)
        return cls(spark, read_raw_orders(spark, folder), read_raw_customers(spark, folder),
                   read_raw_products(spark, folder), **kwargs)

    @classmethod
    def materialized(cls, spark: SparkSession, folder: str, **kwargs) -> RetailPipeline:
        """A pipeline whose staged and enriched relations are checkpointed.

        For jobs that read several layers: the tests of different relations
        prune different columns, so Spark cannot share their shuffles, and
        without this each consumer would re-read and re-stage the raw orders.
        """
        pipe = cls.from_folder(spark, folder, **kwargs)
        pipe.materialize(workspace(spark, folder, "_checkpoints"))
        return pipe

    # ------------------------------------------------------------------ layers
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw_customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw_products)

    @cached_property
    def order_lines(self) -> DataFrame:
        return enrich.enrich_order_lines(self.stg_orders, self.stg_customers, self.stg_products)

    @cached_property
    def revenue_lines(self) -> DataFrame:
        return enrich.revenue_lines(self.stg_orders)

    @cached_property
    def customer_lines(self) -> DataFrame:
        return enrich.customer_lines(self.revenue_lines, self.stg_customers)

    @cached_property
    def product_lines(self) -> DataFrame:
        return enrich.product_lines(self.revenue_lines, self.stg_products)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return marts.daily_revenue(self.revenue_lines)

    @cached_property
    def customer_lifetime_value(self) -> DataFrame:
        return marts.customer_lifetime_value(self.revenue_lines, self.stg_customers, self.as_of)

    # ------------------------------------------------------------------ published forms
    def published(self) -> dict[str, DataFrame]:
        """The six published relations with exactly their published columns."""
        return {
            "stg_orders": self.stg_orders.select(*schemas.STG_ORDERS_COLUMNS),
            "stg_customers": self.stg_customers.select(*schemas.STG_CUSTOMERS_COLUMNS),
            "stg_products": self.stg_products.select(*schemas.STG_PRODUCTS_COLUMNS),
            "int_order_lines": self.order_lines.select(*schemas.INT_ORDER_LINES_COLUMNS),
            "mart_daily_revenue": self.daily_revenue.select(*schemas.DAILY_REVENUE_COLUMNS),
            "mart_customer_lifetime_value":
                self.customer_lifetime_value.select(*schemas.CLV_COLUMNS),
        }

    def materialize(self, fallback_checkpoint_dir: str | None = None) -> None:
        """Checkpoint the staged relations and the enriched lines (reliably, in the
        shared checkpoint folder) so that marts, tests and monitors reuse them
        instead of re-running staging for every consumer.

        ``fallback_checkpoint_dir`` is used only when the session names none.
        """
        checkpoint_dir(self.spark, fallback_checkpoint_dir)
        self.stg_customers = stored(self.stg_customers)
        self.stg_products = stored(self.stg_products)
        # The staged lines are kept as such: tests of them must not see a join's faults.
        self.stg_orders = stored(self.stg_orders)
        self.order_lines = stored(
            enrich.enrich_order_lines(self.stg_orders, self.stg_customers, self.stg_products))
        self.revenue_lines = self.customer_lines = self.product_lines = self.order_lines
        self.__dict__.pop("daily_revenue", None)
        self.__dict__.pop("customer_lifetime_value", None)

    def materialize_revenue(self) -> None:
        """Store only what revenue and its customers are judged by: neither products nor
        the columns and lines' details that no such job reads."""
        self.stg_customers = stored(self.stg_customers)
        self.customer_lines = stored(enrich.customer_lines(self.revenue_lines, self.stg_customers).select(
            "order_id", "order_date", "customer_id", "status", "line_revenue_cents", "is_orphan_order"))
        self.revenue_lines = self.customer_lines
        self.__dict__.pop("daily_revenue", None)
        self.__dict__.pop("customer_lifetime_value", None)


def dataset_tag(folder: str) -> str:
    folder = folder.rstrip("/")
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:8]
    return f"{os.path.basename(folder) or 'data'}-{digest}"


def workspace(spark: SparkSession, folder: str, name: str) -> str:
    """Storage location of a stored table built from the extracts in ``folder``.

    Tables live under the session's warehouse folder, one namespace per input
    folder, so builds over different inputs never overwrite each other.
    """
    return f"{warehouse_dir(spark).rstrip('/')}/martcraft/{dataset_tag(folder)}/{name}"


def ensure_checkpoints(spark: SparkSession, folder: str) -> str:
    """The session's checkpoint folder; when the session names none, one beside the
    stored tables of ``folder`` (never a machine-local temporary folder)."""
    return checkpoint_dir(spark, workspace(spark, folder, "_checkpoints"))
