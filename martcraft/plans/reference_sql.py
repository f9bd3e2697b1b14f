"""Reference SQL for the pipeline's relations, used to test the Spark jobs.

Each ``sql/<name>.sql`` file states one relation in plain SQL (DuckDB dialect)
over the raw tables or over the relations it builds on.  ``composed`` inlines
those relations as common table expressions, giving one statement that reads
only the raw tables.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Intermediate relations in build order, with the statement defining each and
# the relations it reads.
RELATIONS = {
    "stg_orders": ("stage_orders", ()),
    "stg_customers": ("stage_customers", ()),
    "stg_products": ("stage_products", ()),
    "raw_parsed": ("parse_raw_orders", ()),
    "ranked_orders": ("ranked_order_rows", ("raw_parsed",)),
    "customer_history": ("customer_history", ()),
    "price_versions": ("price_change_history", ()),
    "int_order_lines": ("enrich_order_lines", ("stg_orders", "stg_customers", "stg_products")),
    "completed_lines": ("completed_lines", ("int_order_lines",)),
    "mart_daily_revenue": ("daily_revenue_mart", ("int_order_lines",)),
    "mart_customer_lifetime_value": ("customer_lifetime_value_mart",
                                     ("int_order_lines", "stg_customers")),
    "clv_history": ("clv_month_end_history", ("completed_lines",)),
    "chk_unique": ("check_unique_keys", ("stg_orders", "stg_customers", "stg_products",
                                         "int_order_lines", "mart_daily_revenue",
                                         "mart_customer_lifetime_value")),
    "chk_not_null": ("check_not_null_all", ("stg_orders", "stg_customers", "stg_products",
                                            "int_order_lines", "mart_daily_revenue",
                                            "mart_customer_lifetime_value")),
    "chk_relationships": ("check_relationships", ("stg_orders", "stg_customers", "stg_products")),
    "chk_accepted": ("check_accepted_values", ("stg_orders",)),
    "chk_negative": ("check_no_negative_revenue", ("mart_daily_revenue",
                                                   "mart_customer_lifetime_value")),
    "chk_reconciles": ("check_revenue_reconciles", ("mart_daily_revenue", "completed_lines")),
    "chk_future": ("check_no_future_orders", ("int_order_lines",)),
}

# Relations each query statement reads besides the raw tables.
QUERIES = {
    "stage_orders": (),
    "stage_customers": (),
    "stage_products": (),
    "enrich_order_lines": ("stg_orders", "stg_customers", "stg_products"),
    "daily_revenue_mart": ("int_order_lines",),
    "customer_lifetime_value_mart": ("int_order_lines", "stg_customers"),
    "check_accepted_values": ("stg_orders",),
    "check_relationships": ("stg_orders", "stg_customers", "stg_products"),
    "check_no_future_orders": ("int_order_lines",),
    "check_revenue_reconciles": ("mart_daily_revenue", "completed_lines"),
    "check_no_negative_revenue": ("mart_daily_revenue", "mart_customer_lifetime_value"),
    "check_unique_keys": ("stg_orders", "stg_customers", "stg_products", "int_order_lines",
                          "mart_daily_revenue", "mart_customer_lifetime_value"),
    "check_not_null_columns": ("chk_not_null",),
    "status_mix_by_day": ("int_order_lines",),
    "currency_mix_by_day": ("stg_orders", "int_order_lines"),
    "revenue_by_country_current": ("completed_lines",),
    "revenue_by_category_month": ("completed_lines",),
    "product_sales_summary": ("completed_lines",),
    "refund_and_cancel_rates_by_category": ("int_order_lines",),
    "catalog_price_drift": ("completed_lines", "stg_products"),
    "monthly_revenue_trend": ("mart_daily_revenue",),
    "rolling_28_day_revenue": ("mart_daily_revenue",),
    "freshness_days_stale": ("mart_daily_revenue",),
    "daily_volume_baseline": ("completed_lines",),
    "volume_latest_vs_trailing_avg": ("completed_lines",),
    "load_volume_monitor": ("raw_parsed",),
    "new_vs_returning_revenue_by_day": ("completed_lines",),
    "signup_cohort_retention": ("completed_lines", "stg_customers"),
    "order_consistency_issues": ("int_order_lines",),
    "top_customers_by_lifetime_value": ("mart_customer_lifetime_value",),
    "customer_revenue_concentration": ("mart_customer_lifetime_value",),
    "merged_customer_accounts": (),
    "duplicate_product_resolution": (),
    "orphan_lines_by_cause": ("int_order_lines",),
    "clv_month_end_history": ("completed_lines",),
    "cleaning_audit": ("ranked_orders",),
    "rejected_order_lines": ("ranked_orders",),
    "raw_issue_profile": ("raw_parsed",),
    "customer_history_snapshot": ("customer_history",),
    "customers_as_of_instant": ("customer_history",),
    "customer_country_changes": ("customer_history",),
    "check_history_intervals": ("customer_history",),
    "history_current_drift": ("customer_history", "stg_customers"),
    "revenue_by_country_point_in_time": ("completed_lines", "stg_orders", "customer_history"),
    "data_test_report": ("chk_unique", "chk_not_null", "chk_relationships", "chk_accepted",
                         "chk_negative", "chk_reconciles", "chk_future"),
    "customer_activity_segments": ("clv_history",),
    "lifetime_value_by_person": ("completed_lines",),
    "products_bought_together": ("stg_orders",),
    "price_change_history": (),
    "price_change_effect": ("stg_orders", "price_versions"),
    "closed_month_revenue_ledger": ("ranked_orders",),
    "refund_lag_profile": ("raw_parsed", "stg_products"),
    "unreadable_raw_values": ("raw_parsed",),
    "raw_orders_as_read": (),
    "raw_customers_as_read": (),
    "raw_products_as_read": (),
}


def statement(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return "\n".join(line for line in f.read().splitlines()
                         if not line.lstrip().startswith("--")).strip().rstrip(";")


def _closure(direct) -> list[str]:
    needed = set()
    stack = list(direct)
    while stack:
        rel = stack.pop()
        if rel not in needed:
            needed.add(rel)
            stack.extend(RELATIONS[rel][1])
    return [rel for rel in RELATIONS if rel in needed]


def composed(name: str) -> str:
    """One statement for ``name`` that reads only the raw tables."""
    deps = _closure(QUERIES[name])
    if not deps:
        return statement(name)
    ctes = ",\n".join(f"{rel} AS (\n{statement(RELATIONS[rel][0])}\n)" for rel in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement(name)}\n)"


def available() -> list[str]:
    return list(QUERIES)
