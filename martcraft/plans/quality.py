"""Data tests, the cleaning audit and raw-data profiling of the retail pipeline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.functions.money import cents_to_usd
from martcraft.functions.parsing import parse_event_time
from martcraft.functions.text import blank_to_null, is_blank
from martcraft.operators import checks
from martcraft.operators.dedupe import RANK_COL, rank_within_key
from martcraft.operators.joins import unmatched_keys
from martcraft.operators.rollups import count_if
from martcraft.plans import staging
from martcraft.plans.marts import DEFAULT_AS_OF, completed_lines, daily_revenue_cents
from martcraft.plans.retail import RetailPipeline, workspace
from martcraft.schemas import ORDER_TEXT_COLUMNS
from martcraft.sources.tables import overwrite_table

# Grain of each published relation.
UNIQUE_KEYS = (
    ("stg_orders", "order_line_id"),
    ("stg_customers", "customer_id"),
    ("stg_products", "product_id"),
    ("int_order_lines", "order_line_id"),
    ("mart_daily_revenue", "date_day"),
    ("mart_customer_lifetime_value", "customer_id"),
)

# Columns that must never be NULL, per relation.
REQUIRED_COLUMNS = (
    ("stg_orders", ("order_line_id", "order_id", "created_at")),
    ("stg_customers", ("customer_id",)),
    ("stg_products", ("product_id",)),
    ("int_order_lines", ("order_line_id", "order_id", "order_date")),
    ("mart_daily_revenue", ("date_day", "revenue_usd")),
    ("mart_customer_lifetime_value", ("customer_id", "lifetime_revenue_usd")),
)

ACCEPTED_VALUES = (
    ("currency", staging.ACCEPTED_CURRENCIES),
    ("status", staging.ACCEPTED_STATUSES),
)

RELATIONSHIPS = (
    ("customer_id", "stg_customers"),
    ("product_id", "stg_products"),
)

RULES = ("no_negative_revenue", "revenue_reconciles", "no_future_orders")


# --------------------------------------------------------------------------- checks

def duplicated_keys(relations: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
    """Relation, key column and ``(value, n)`` of its duplicated keys, for every published relation."""
    # The marts have fewer rows than the relations they are built from, which are counted.
    rows = {name: relations[name].count() for name in ("stg_orders", "stg_customers", "stg_products", "int_order_lines")}
    rows["mart_customer_lifetime_value"] = rows["stg_customers"]
    return [(rel, column, checks.duplicated_values(relations[rel], column, rows.get(rel))) for rel, column in UNIQUE_KEYS]


def unique_key_violations(relations: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for rel, column, dup in duplicated_keys(relations):
        parts.append(dup.select(F.lit(rel).alias("relation"), F.lit(column).alias("column_name"),
                                F.col("value").cast("string").alias("value"),
                                F.col("n").cast("long").alias("n")))
    return reduce(DataFrame.unionByName, parts)


def null_column_counts(relations: dict[str, DataFrame]) -> DataFrame:
    """``(relation, column_name, null_rows)`` for all twelve required columns."""
    parts = []
    for rel, columns in REQUIRED_COLUMNS:
        counts = checks.null_counts(relations[rel], columns)
        parts.append(counts.select(F.lit(rel).alias("relation"), "column_name",
                                   F.col("null_rows").cast("long").alias("null_rows")))
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(relations: dict[str, DataFrame]) -> DataFrame:
    return null_column_counts(relations).where(F.col("null_rows") > 0)


def accepted_value_violations(stg_orders: DataFrame) -> DataFrame:
    parts = [checks.unexpected_values(stg_orders, column, accepted)
             .select(F.lit(column).alias("column_name"), "value", F.col("n").cast("long").alias("n"))
             for column, accepted in ACCEPTED_VALUES]
    return reduce(DataFrame.unionByName, parts)


def relationship_violations(stg_orders: DataFrame, stg_customers: DataFrame,
                            stg_products: DataFrame) -> DataFrame:
    parents = {"stg_customers": stg_customers, "stg_products": stg_products}
    parts = []
    for column, parent in RELATIONSHIPS:
        missing = unmatched_keys(stg_orders, column, parents[parent], column)
        parts.append(missing.select(F.lit(column).alias("column_name"), "order_line_id",
                                    F.col(column).alias("value")))
    return reduce(DataFrame.unionByName, parts)


def negative_revenue(daily: DataFrame, clv: DataFrame) -> DataFrame:
    day_rows = daily.where(F.col("revenue_usd") < 0).select("date_day", "revenue_usd")
    customer_rows = clv.where(F.col("lifetime_revenue_usd") < 0).select(
        F.lit(None).cast("date").alias("date_day"),
        F.col("lifetime_revenue_usd").alias("revenue_usd"))
    return checks.union_violations(day_rows, customer_rows)


def reconciliation_gap(daily: DataFrame, order_lines: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """One row when the published daily mart and the completed lines differ by a cent or more."""
    mart = daily.select(F.round(F.col("revenue_usd") * 100).cast("long").alias("mart_cents"),
                        F.lit(None).cast("long").alias("lines_cents"))
    lines = completed_lines(order_lines).select(
        F.lit(None).cast("long").alias("mart_cents"), F.col("line_revenue_cents").alias("lines_cents"))
    both = mart.unionByName(lines).agg(F.sum("mart_cents").alias("mart_cents"),
                                       F.sum("lines_cents").alias("lines_cents"))
    return both.where(checks.gap_at_least(F.col("mart_cents"), F.col("lines_cents"),
                                          F.lit(tolerance_cents))) \
        .select(cents_to_usd("mart_cents").alias("mart_revenue"),
                cents_to_usd("lines_cents").alias("lines_revenue"))


def future_orders(order_lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return order_lines.where(F.col("order_date") > F.lit(as_of).cast("date")) \
        .select("order_line_id", "order_date")


def user_violations(spark: SparkSession, relations: dict[str, DataFrame], query: str) -> DataFrame:
    """Rows of a user's SQL query, which names the published relations in braces."""
    return spark.sql(query, **relations)


def test_report(pipe: RetailPipeline, user_tests: dict[str, str] | None = None) -> DataFrame:
    """All 25 tests, one row each, failing or not: ``(test_name, failures, status)``.

    ``user_tests`` adds tests by name: SQL whose rows are violations.
    """
    rel = pipe.published()
    parts = []
    for relation, column, dup in duplicated_keys(rel):
        n = dup.agg(F.count(F.lit(1)).alias("failures"))
        parts.append(n.select(F.lit(f"unique:{relation}.{column}").alias("test_name"), "failures"))
    nulls = null_column_counts(rel).select(
        F.concat(F.lit("not_null:"), F.col("relation"), F.lit("."), F.col("column_name"))
        .alias("test_name"), F.col("null_rows").alias("failures"))
    parts.append(nulls)
    rels = relationship_violations(rel["stg_orders"], rel["stg_customers"], rel["stg_products"])
    for column, _ in RELATIONSHIPS:
        n = rels.where(F.col("column_name") == column).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(n.select(F.lit(f"relationships:stg_orders.{column}").alias("test_name"),
                              "failures"))
    accepted = accepted_value_violations(rel["stg_orders"])
    for column, _ in ACCEPTED_VALUES:
        n = accepted.where(F.col("column_name") == column).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(n.select(F.lit(f"accepted_values:stg_orders.{column}").alias("test_name"),
                              "failures"))
    rule_frames = {
        "no_negative_revenue": negative_revenue(rel["mart_daily_revenue"],
                                                rel["mart_customer_lifetime_value"]),
        "revenue_reconciles": reconciliation_gap(rel["mart_daily_revenue"], pipe.revenue_lines),
        "no_future_orders": future_orders(pipe.revenue_lines, pipe.as_of),
    }
    for rule in RULES:
        n = rule_frames[rule].agg(F.count(F.lit(1)).alias("failures"))
        parts.append(n.select(F.lit(f"rule:{rule}").alias("test_name"), "failures"))
    for name, query in (user_tests or {}).items():
        n = user_violations(pipe.spark, rel, query).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(n.select(F.lit(f"user:{name}").alias("test_name"), "failures"))
    report = reduce(DataFrame.unionByName, parts)
    return report.select("test_name", F.col("failures").cast("long").alias("failures"),
                         checks.status_of(F.col("failures")).alias("status"))


# --------------------------------------------------------------------------- audit

def customer_outcomes(raw_customers: DataFrame) -> DataFrame:
    """Every raw customer row as superseded, merged or kept."""
    ranked = rank_within_key(raw_customers.withColumn("_updated_ts",
                                                      staging.parse_iso_datetime("updated_at")),
                             ["customer_id"], staging.current_row_order())
    superseded = ranked.where(F.col(RANK_COL) > 1).select(F.lit("superseded").alias("outcome"))
    current = staging.clean_customer_rows(ranked.where(F.col(RANK_COL) == 1))
    by_email = rank_within_key(current.where(F.col("email").isNotNull()), ["email"],
                               staging.survivor_order(), rank_col="_email_rank")
    keyed = by_email.select(F.when(F.col("_email_rank") > 1, F.lit("merged"))
                            .otherwise(F.lit("kept")).alias("outcome"))
    unkeyed = current.where(F.col("email").isNull()).select(F.lit("kept").alias("outcome"))
    return superseded.unionByName(keyed).unionByName(unkeyed)


def product_outcomes(raw_products: DataFrame) -> DataFrame:
    ranked = rank_within_key(raw_products.withColumn("price_exact", staging.parse_product_price()),
                             ["product_id"], staging.product_priority())
    # Rows without a product id stand for no product, so none of them survives either.
    return ranked.select(F.when((F.col(RANK_COL) > 1) | is_blank("product_id"), F.lit("duplicate"))
                         .otherwise(F.lit("kept")).alias("outcome"))


def cleaning_audit_counts(pipe: RetailPipeline) -> DataFrame:
    orders = staging.ranked_order_rows(pipe.raw_orders, keep_raw=False).select(
        F.lit("stg_orders").alias("relation"), "outcome")
    customers = customer_outcomes(pipe.raw_customers).select(
        F.lit("stg_customers").alias("relation"), "outcome")
    products = product_outcomes(pipe.raw_products).select(
        F.lit("stg_products").alias("relation"), "outcome")
    return (orders.unionByName(customers).unionByName(products)
            .groupBy("relation", "outcome").agg(F.count(F.lit(1)).cast("long").alias("row_count")))


def rejected_rows(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows that staging discards, unchanged, with the reason."""
    ranked = staging.ranked_order_rows(raw_orders, keep_raw=True)
    return ranked.where(F.col("outcome") != "kept").select(
        *[F.col(f"raw_{c}").alias(c) for c in ORDER_TEXT_COLUMNS], "loaded_at",
        F.col("outcome").alias("reason"))


# --------------------------------------------------------------------------- profiling

def _stack(df: DataFrame, metrics: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS BIGINT)" for m in metrics)
    return df.selectExpr(f"stack({len(metrics)}, {pairs}) as (metric, value)")


def raw_issue_profile(pipe: RetailPipeline) -> DataFrame:
    """Defect counts measured from the raw extracts themselves."""
    products = pipe.raw_products.agg(
        F.count(F.lit(1)).alias("raw_products"),
        (F.count(F.lit(1)) - F.countDistinct("product_id")).alias("duplicate_product_skus"),
        count_if(is_blank("category")).alias("products_missing_category"))
    current = staging.clean_customer_rows(staging.current_crm_rows(pipe.raw_customers))
    dropped = staging.merged_away_accounts(current).select(
        F.lit(0).alias("_current"), F.lit(1).alias("_dropped"), F.lit(False).alias("_no_email"))
    accounts = current.select(F.lit(1).alias("_current"), F.lit(0).alias("_dropped"),
                              F.col("email").isNull().alias("_no_email"))
    customers = accounts.unionByName(dropped).agg(
        F.sum("_current").alias("raw_customers"),
        count_if(F.col("_no_email")).alias("customers_missing_email"),
        F.sum("_dropped").alias("duplicate_customer_emails"))
    per_line = pipe.raw_orders.groupBy("order_line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.coalesce(F.col("quantity").try_cast("int") < 0, F.lit(False))).alias("neg"),
        F.max(parse_event_time("created_at").isNull()).alias("bad_ts"),
        F.max(blank_to_null("customer_id").isNull()).alias("no_customer"))
    orders = per_line.agg(
        F.sum("copies").alias("raw_order_lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_order_lines"),
        count_if(F.col("neg")).alias("negative_quantities"),
        count_if(F.col("bad_ts")).alias("unparseable_timestamps"),
        count_if(F.col("no_customer")).alias("orphan_order_lines_no_customer"))
    return (_stack(products, ["raw_products", "duplicate_product_skus",
                              "products_missing_category"])
            .unionByName(_stack(customers.fillna(0, ["raw_customers",
                                                     "duplicate_customer_emails"]),
                                ["raw_customers", "customers_missing_email",
                                 "duplicate_customer_emails"]))
            .unionByName(_stack(orders.fillna(0, ["raw_order_lines", "duplicate_order_lines"]),
                                ["raw_order_lines", "duplicate_order_lines", "negative_quantities",
                                 "unparseable_timestamps", "orphan_order_lines_no_customer"])))


def merged_accounts(raw_customers: DataFrame) -> DataFrame:
    current = staging.clean_customer_rows(staging.current_crm_rows(raw_customers))
    return staging.merged_away_accounts(current).select(
        "customer_id", "email", "signup_date", "survivor_customer_id", "survivor_signup_date")


def duplicate_products(raw_products: DataFrame) -> DataFrame:
    priced = raw_products.withColumn("price", staging.parse_product_price())
    grouped = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max_by("price", "unit_price_raw").alias("text_order_price"))
    return grouped.where(F.col("candidate_rows") >= 2).select(
        "product_id", F.col("candidate_rows").cast("long").alias("candidate_rows"),
        F.col("min_price").cast("double").alias("min_price"),
        F.col("max_price").cast("double").alias("max_price"),
        F.col("max_price").cast("double").alias("kept_price"),
        F.col("text_order_price").cast("double").alias("text_order_price"),
        (~F.col("max_price").eqNullSafe(F.col("text_order_price"))).alias("disagree"))


def orphan_causes(pipe: RetailPipeline) -> DataFrame:
    orphans = pipe.customer_lines.where(F.col("is_orphan_order"))
    current = staging.clean_customer_rows(staging.current_crm_rows(pipe.raw_customers))
    dropped = staging.merged_away_accounts(current).select(
        F.col("customer_id").alias("_dropped_id")).distinct()
    tagged = orphans.join(dropped, orphans["customer_id"] == dropped["_dropped_id"], "left")
    cause = (F.when(F.col("customer_id").isNull(), F.lit("missing_id"))
             .when(F.col("_dropped_id").isNotNull(), F.lit("merged_account"))
             .otherwise(F.lit("unknown_account")))
    completed = F.col("status") == "completed"
    return tagged.withColumn("cause", cause).groupBy("cause").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        count_if(completed).cast("long").alias("completed_lines"),
        cents_to_usd(F.sum(F.when(completed, F.col("line_revenue_cents")))).alias(
            "completed_revenue_usd"))


# --------------------------------------------------------------------------- jobs

def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated grain keys in the six published relations."""
    return unique_key_violations(RetailPipeline.materialized(spark, folder).published())


def check_not_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the twelve required columns that have any."""
    return not_null_violations(RetailPipeline.materialized(spark, folder).published())


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged currency and status values outside the accepted lists."""
    return accepted_value_violations(RetailPipeline.from_folder(spark, folder).stg_orders)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines whose customer or product key has no staged parent."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return relationship_violations(pipe.stg_orders, pipe.stg_customers, pipe.stg_products)


def check_no_negative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Negative revenue in either mart."""
    pipe = RetailPipeline.from_folder(spark, folder)
    rel = pipe.published()
    return negative_revenue(rel["mart_daily_revenue"], rel["mart_customer_lifetime_value"])


def check_revenue_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """The daily mart total against the completed-line total (one row when off by a cent)."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return reconciliation_gap(pipe.daily_revenue, pipe.revenue_lines)


def check_no_future_orders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order lines dated after the run date."""
    return future_orders(RetailPipeline.from_folder(spark, folder).revenue_lines, as_of)


def data_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 25 data tests in one table, each evaluated even when others fail.

    The staged and enriched relations are checkpointed first, so the tests read
    them instead of re-staging the raw orders once per test.
    """
    return test_report(RetailPipeline.materialized(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row accounted as kept, duplicate, superseded, merged or rejected."""
    return cleaning_audit_counts(RetailPipeline.from_folder(spark, folder))


def rejected_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the discarded raw order rows with their reason in a side table."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return overwrite_table(rejected_rows(pipe.raw_orders),
                           workspace(spark, folder, "quarantine_rejected_order_lines"))


def raw_issue_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Defects of the raw extracts measured from the data."""
    return raw_issue_profile(RetailPipeline.from_folder(spark, folder))


def merged_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """CRM accounts dropped by the email merge, with the surviving account."""
    return merged_accounts(RetailPipeline.from_folder(spark, folder).raw_customers)


def duplicate_product_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """How each duplicated catalog product resolves, against a text sort of prices."""
    return duplicate_products(RetailPipeline.from_folder(spark, folder).raw_products)


def orphan_lines_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan order lines by cause: missing id, merged account or unknown account."""
    return orphan_causes(RetailPipeline.from_folder(spark, folder))

