"""Readers of the raw extract tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martcraft import schemas

RAW_SCHEMAS = {
    "raw_orders": schemas.RAW_ORDERS,
    "raw_customers": schemas.RAW_CUSTOMERS,
    "raw_products": schemas.RAW_PRODUCTS,
    "raw_catalog_extracts": schemas.RAW_CATALOG_EXTRACTS,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw extract table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "raw_orders")


def read_raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "raw_customers")


def read_raw_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "raw_products")


def read_raw_catalog_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "raw_catalog_extracts")
