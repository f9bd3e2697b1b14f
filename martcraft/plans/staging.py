"""Staging: clean the three raw extracts into keyed relations.

* ``stage_orders``     one row per order line: the newest copy, if valid
* ``stage_customers``  one row per current CRM account after the email merge
* ``stage_products``   one row per catalog product at its highest price

Internal frames carry exact decimal prices next to the published ``double``
columns; ``published`` selects the published columns only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft import schemas
from martcraft.functions.money import convert_to_usd, read_price
from martcraft.functions.parsing import parse_event_time, parse_iso_date, parse_iso_datetime, \
    strip_money_symbols
from martcraft.functions.text import blank_to_null, clean_email, fill_default, trimmed_lower, \
    trimmed_upper
from martcraft.operators.dedupe import RANK_COL, asc_nulls_last, ascending_key, \
    descending_time_key, keep_first, keep_highest, keep_latest, merge_on_match_key, \
    priority_struct, rank_within_key

# Accepted codes of the published order lines.
ACCEPTED_CURRENCIES = ("USD", "EUR", "GBP")
ACCEPTED_STATUSES = ("completed", "cancelled", "refunded", "pending")

# Columns (in output order) that break ties between copies of one order line
# with the same event time: the smallest row wins, NULLs last.
ORDER_TIE_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "unit_price_exact",
                     "unit_price_usd_exact", "currency", "status")


# --------------------------------------------------------------------------- orders

def clean_order_rows(raw_orders: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every raw order row with trimmed, folded and parsed columns (no rows dropped).

    ``order_line_id`` is kept exactly as delivered.  With ``keep_raw`` the nine
    raw text columns are carried along as ``raw_<name>``.
    """
    raw_cols = [F.col(c).alias(f"raw_{c}") for c in schemas.ORDER_TEXT_COLUMNS] if keep_raw else []
    rows = raw_orders.select(
        F.col("order_line_id"),
        blank_to_null("order_id").alias("order_id"),
        blank_to_null("customer_id").alias("customer_id"),
        blank_to_null("product_id").alias("product_id"),
        F.col("quantity").try_cast("int").alias("quantity"),
        read_price("unit_price").alias("unit_price_exact"),
        trimmed_upper("currency").alias("currency"),
        trimmed_lower("status").alias("status"),
        parse_event_time("created_at").alias("created_at"),
        F.col("loaded_at"),
        *raw_cols,
    )
    return rows.withColumn("unit_price_usd_exact",
                           convert_to_usd("unit_price_exact", "currency"))


def newest_copy_order() -> list[Column]:
    """Copy priority within an order line: latest event time first, then smallest row."""
    return [F.col("created_at").desc_nulls_last(), *asc_nulls_last(ORDER_TIE_COLUMNS)]


# Cleaned columns of a copy, carried by ``copy_priority`` so that ``min`` yields the copy.
COPY_PAYLOAD = ("order_id", "customer_id", "product_id", "quantity", "unit_price_exact",
                "unit_price_usd_exact", "currency", "status", "created_at")


def copy_priority(payload=COPY_PAYLOAD) -> Column:
    """The copy priority of ``newest_copy_order`` as a struct: ``min`` picks the survivor."""
    fields = descending_time_key("created_at")
    for c in ORDER_TIE_COLUMNS:
        fields += ascending_key(c)
    return priority_struct(fields, payload)


def copy_columns(priority: str) -> list[Column]:
    """The cleaned columns of a copy, read back from its ``copy_priority`` without payload."""
    created_at = F.timestamp_micros(-F.col(priority)["_p1"]).cast("timestamp_ntz").alias("created_at")
    ties = [F.col(priority)[f"_p{2 * i + 3}"].alias(c) for i, c in enumerate(ORDER_TIE_COLUMNS)]
    return [*ties, created_at]


def order_rejection_reason() -> Column:
    """First validation rule a surviving copy fails, NULL when it is valid."""
    return (F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
            .when(F.col("created_at").isNull(), F.lit("bad_created_at"))
            .when(F.coalesce(F.col("quantity") <= 0, F.lit(True)), F.lit("bad_quantity"))
            .when(F.coalesce(F.col("unit_price_exact") < 0, F.lit(True)), F.lit("negative_price")))


def is_valid_line() -> Column:
    return (F.col("order_id").isNotNull() & F.col("created_at").isNotNull()
            & F.coalesce(F.col("quantity") > 0, F.lit(False))
            & F.coalesce(F.col("unit_price_exact") >= 0, F.lit(False)))


def with_published_prices(df: DataFrame) -> DataFrame:
    return (df.withColumn("unit_price", F.col("unit_price_exact").cast("double"))
            .withColumn("unit_price_usd", F.col("unit_price_usd_exact").cast("double")))


def newest_copies(cleaned: DataFrame) -> DataFrame:
    """The surviving copy of every order line, valid or not."""
    return keep_latest(cleaned, "order_line_id", "created_at", ORDER_TIE_COLUMNS)


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Staged order lines: deduplicate first, then validate (an invalid newest copy
    removes the line; an older valid copy never replaces it)."""
    survivors = newest_copies(clean_order_rows(raw_orders))
    return with_published_prices(survivors.where(is_valid_line()))


def ranked_order_rows(raw_orders: DataFrame, keep_raw: bool = True) -> DataFrame:
    """Every raw order row with its copy rank and, for rank 1, its rejection reason."""
    ranked = rank_within_key(clean_order_rows(raw_orders, keep_raw=keep_raw),
                             ["order_line_id"], newest_copy_order())
    outcome = (F.when(F.col(RANK_COL) > 1, F.lit("duplicate"))
               .otherwise(F.coalesce(order_rejection_reason(), F.lit("kept"))))
    return ranked.withColumn("outcome", outcome)


# --------------------------------------------------------------------------- customers

CUSTOMER_RAW_ORDER = schemas.CUSTOMER_TEXT_COLUMNS + ("extract_date",)


def current_crm_rows(raw_customers: DataFrame, as_of_extract=None) -> DataFrame:
    """The CRM state: per account, its row from the latest extract holding it, then
    the latest ``updated_at``, then the smallest row."""
    rows = raw_customers
    if as_of_extract is not None:
        rows = rows.where(F.col("extract_date") <= F.lit(as_of_extract).cast("date"))
    return keep_first(rows.withColumn("_updated_ts", parse_iso_datetime("updated_at")),
                      ["customer_id"], current_row_order()).drop("_updated_ts")


def current_row_order() -> list[Column]:
    return [F.col("extract_date").desc_nulls_last(), F.col("_updated_ts").desc_nulls_last(),
            *asc_nulls_last(CUSTOMER_RAW_ORDER)]


def clean_customer_rows(rows: DataFrame, extra=()) -> DataFrame:
    """Cleaned customer columns in published order (plus ``extra`` columns as they are)."""
    return rows.select(
        F.col("customer_id"),
        F.trim("first_name").alias("first_name"),
        F.trim("last_name").alias("last_name"),
        clean_email("email").alias("email"),
        fill_default("country", "Unknown").alias("country"),
        parse_iso_date("signup_date").alias("signup_date"),
        parse_iso_datetime("updated_at").alias("updated_at"),
        *[F.col(c) for c in extra],
    )


def survivor_order() -> list[Column]:
    """Within one email, the earliest signup wins, then the smallest customer id."""
    return [F.col("signup_date").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]


def merge_accounts(cleaned: DataFrame) -> DataFrame:
    """Keep one account per email (earliest signup); accounts without email all stay."""
    return merge_on_match_key(cleaned, "email", survivor_order())


def stage_customers_as_of(raw_customers: DataFrame, as_of_extract=None) -> DataFrame:
    return merge_accounts(clean_customer_rows(current_crm_rows(raw_customers, as_of_extract)))


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Current cleaned customers, one row per customer_id, duplicates merged by email."""
    return stage_customers_as_of(raw_customers)


def merged_away_accounts(cleaned_current: DataFrame) -> DataFrame:
    """Accounts the email merge drops, with the surviving account of their email."""
    ranked = rank_within_key(cleaned_current.where(F.col("email").isNotNull()),
                             ["email"], survivor_order())
    survivors = ranked.where(F.col(RANK_COL) == 1).select(
        F.col("email").alias("_survivor_email"),
        F.col("customer_id").alias("survivor_customer_id"),
        F.col("signup_date").alias("survivor_signup_date"))
    dropped = ranked.where(F.col(RANK_COL) > 1).drop(RANK_COL)
    return dropped.join(survivors, dropped["email"] == survivors["_survivor_email"], "inner") \
        .drop("_survivor_email")


# --------------------------------------------------------------------------- products

PRODUCT_RAW_ORDER = schemas.PRODUCT_TEXT_COLUMNS


def parse_product_price(c: str = "unit_price_raw") -> Column:
    """Catalog price text with every ``$`` and ``,`` removed, as an exact decimal."""
    return read_price(strip_money_symbols(c))


def product_priority() -> list[Column]:
    """Highest parsed price first (numeric order), then the smallest raw row."""
    return [F.col("price_exact").desc_nulls_last(), *asc_nulls_last(PRODUCT_RAW_ORDER)]


def stage_products(raw_products: DataFrame) -> DataFrame:
    """One row per product_id: the highest-priced row, cleaned."""
    priced = raw_products.withColumn("price_exact", parse_product_price())
    priced = priced.where(F.trim("product_id") != "")
    best = keep_highest(priced, "product_id", "price_exact", PRODUCT_RAW_ORDER)
    return best.select(
        F.col("product_id"),
        blank_to_null("sku").alias("sku"),
        F.trim("product_name").alias("product_name"),
        fill_default("category", "Uncategorized").alias("category"),
        F.col("price_exact").cast("double").alias("unit_price_usd"),
        F.col("price_exact"),
    )


def published(df: DataFrame, columns) -> DataFrame:
    return df.select(*columns)
