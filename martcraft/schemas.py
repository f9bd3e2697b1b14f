"""Declared schemas of the raw extracts and column lists of published relations.

Raw extracts are read with these all-text schemas (only the loader's own
columns are typed); staging parses and casts.  Declaring the schema avoids an
inference scan and keeps types independent of the data.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


ORDER_TEXT_COLUMNS = ("order_line_id", "order_id", "customer_id", "product_id", "quantity",
                      "unit_price", "currency", "status", "created_at")
CUSTOMER_TEXT_COLUMNS = ("customer_id", "first_name", "last_name", "email", "country",
                         "signup_date", "updated_at")
PRODUCT_TEXT_COLUMNS = ("product_id", "sku", "product_name", "category", "unit_price_raw")

RAW_ORDERS = T.StructType(_text(*ORDER_TEXT_COLUMNS)
                          + [T.StructField("loaded_at", T.TimestampNTZType(), True)])
RAW_CUSTOMERS = T.StructType(_text(*CUSTOMER_TEXT_COLUMNS)
                             + [T.StructField("extract_date", T.DateType(), True)])
RAW_PRODUCTS = T.StructType(_text(*PRODUCT_TEXT_COLUMNS))
RAW_CATALOG_EXTRACTS = T.StructType(_text(*PRODUCT_TEXT_COLUMNS)
                                    + [T.StructField("extract_date", T.DateType(), True)])

ORDER_EXTRACT_TEXT = T.StructType(_text(*ORDER_TEXT_COLUMNS))
CUSTOMER_EXTRACT_TEXT = T.StructType(_text(*CUSTOMER_TEXT_COLUMNS))
PRODUCT_EXTRACT_TEXT = T.StructType(_text(*PRODUCT_TEXT_COLUMNS))

STG_ORDERS_COLUMNS = ("order_line_id", "order_id", "customer_id", "product_id", "quantity",
                      "unit_price", "unit_price_usd", "currency", "status", "created_at")
STG_CUSTOMERS_COLUMNS = ("customer_id", "first_name", "last_name", "email", "country",
                         "signup_date", "updated_at")
STG_PRODUCTS_COLUMNS = ("product_id", "sku", "product_name", "category", "unit_price_usd")
INT_ORDER_LINES_COLUMNS = ("order_line_id", "order_id", "order_date", "customer_id", "product_id",
                           "quantity", "unit_price_usd", "currency", "status", "line_revenue_usd",
                           "customer_country", "product_category", "product_name",
                           "is_orphan_order")
DAILY_REVENUE_COLUMNS = ("date_day", "orders", "order_lines", "revenue_usd", "avg_order_value_usd")
CLV_COLUMNS = ("customer_id", "email", "country", "signup_date", "first_order_date",
               "last_order_date", "total_orders", "lifetime_revenue_usd", "avg_order_value_usd",
               "days_since_last_order")
HISTORY_COLUMNS = STG_CUSTOMERS_COLUMNS + ("valid_from", "valid_to")
HEALTH_LOG_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType(), True),
    T.StructField("checked_at", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("metric_value", T.DoubleType(), True),
    T.StructField("details", T.StringType(), True),
])
