"""Exports of the marts for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martcraft import schemas
from martcraft.plans.retail import RetailPipeline, workspace
from martcraft.sources.extracts import export_csv, read_csv_extract

DAILY_REVENUE_SCHEMA = T.StructType([
    T.StructField("date_day", T.DateType(), True),
    T.StructField("orders", T.LongType(), True),
    T.StructField("order_lines", T.LongType(), True),
    T.StructField("revenue_usd", T.DoubleType(), True),
    T.StructField("avg_order_value_usd", T.DoubleType(), True),
])


def export_daily_revenue(daily: DataFrame, path: str) -> DataFrame:
    """Write the daily mart as a headered CSV folder and return it read back typed."""
    export_csv(daily.select(*schemas.DAILY_REVENUE_COLUMNS), path,
               money_columns=("revenue_usd", "avg_order_value_usd"), date_columns=("date_day",))
    return read_csv_extract(daily.sparkSession, path, DAILY_REVENUE_SCHEMA)


def export_daily_revenue_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the daily revenue mart as CSV for finance tools and read it back."""
    daily = RetailPipeline.from_folder(spark, folder).daily_revenue
    return export_daily_revenue(daily, workspace(spark, folder, "exports/daily_revenue_csv"))
