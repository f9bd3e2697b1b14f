"""Physical plans: pruning, pushdown, partial top-1 and no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from martcraft.operators import checks
from martcraft.operators.joins import lookup_join
from martcraft.plans import analytics, enrich, forecasting
from martcraft.plans.retail import RetailPipeline
from martcraft.session import HASH_JOIN_SIZE, PARTITION_SIZE, SPLIT_SIZE, prepare_session


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def pipe(spark, sf0001):
    return RetailPipeline.from_folder(spark, sf0001)


@pytest.mark.parametrize("layer", ["stg_orders", "stg_customers", "stg_products", "order_lines",
                                   "daily_revenue", "customer_lifetime_value"])
def test_no_python_and_no_cartesian_product(pipe, layer):
    plan = _plan(getattr(pipe, layer))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_dedupe_limits_rows_before_the_shuffle(pipe):
    for layer in ("stg_orders", "stg_customers", "stg_products"):
        plan = _plan(getattr(pipe, layer))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_daily_mart_scan_reads_only_needed_columns(pipe):
    plan = _plan(pipe.daily_revenue)
    scan = [line for line in plan.splitlines() if "raw_orders.parquet" in line][0]
    assert "loaded_at" not in scan


def test_email_merge_keeps_missing_emails_out_of_the_window(pipe):
    plan = pipe.stg_customers._jdf.queryExecution().optimizedPlan().toString()
    window_branch, _, plain_branch = plan.partition("Union")
    assert plain_branch and "Window" in plan
    assert "isnull" in plain_branch.lower()


def test_orders_of_the_largest_customer_are_spread_over_days(pipe):
    plan = _plan(analytics.new_vs_returning(pipe.customer_lines))
    assert re.search(r"Join \[customer_id#\d+, order_date#\d+\]", plan)
    assert pipe.spark.conf.get(HASH_JOIN_SIZE) == pipe.spark.conf.get(PARTITION_SIZE)


def test_cohorts_count_orders_dealt_by_order(pipe):
    plan = _plan(analytics.cohort_retention(pipe.customer_lines, pipe.stg_customers))
    assert re.search(r"hashpartitioning\(order_id#\d+, \d+\), REPARTITION_BY_COL", plan)


def test_duplicate_keys_take_more_tasks_for_more_rows(spark):
    keys = spark.range(100).selectExpr("CAST(id % 99 AS STRING) AS key")
    found = checks.duplicated_values(keys, "key", rows=3 * checks.VALUES_PER_TASK)
    assert found.rdd.getNumPartitions() == 3
    assert [tuple(r) for r in found.collect()] == [("0", 2)]


def test_tasks_read_no_more_than_they_can_sort(spark):
    before = spark.conf.get(SPLIT_SIZE)
    try:
        for given, used in (("134217728b", "32m"), ("1m", "1m")):
            spark.conf.set(SPLIT_SIZE, given)
            assert prepare_session(spark).conf.get(SPLIT_SIZE) == used
    finally:
        spark.conf.set(SPLIT_SIZE, before)


def test_enrichment_joins_carry_no_derived_columns(pipe):
    plan = enrich.enrich_order_lines(pipe.stg_orders, pipe.stg_customers, pipe.stg_products) \
        ._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Join ")
    assert "AS line_revenue_cents" in above and "AS line_revenue_cents" not in below


def test_customer_features_do_not_multiply_rows(pipe):
    assert "Expand" not in _plan(forecasting.customer_features(pipe.customer_lines, pipe.stg_customers, pipe.as_of))


def test_lifetime_value_hands_no_task_all_customers(pipe):
    plan = _plan(pipe.customer_lifetime_value)
    assert "SortMergeJoin [customer_id" in plan and "Broadcast" not in plan


def test_lookup_does_not_sort_the_lines_of_the_largest_customer(spark):
    lines = prepare_session(spark).range(1000).selectExpr("concat('C', 1 + id div 1000) AS customer_id", "id")
    customers = spark.range(9).selectExpr("concat('C', id) AS customer_id", "'DE' AS country")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = lookup_join(lines, customers, "customer_id", ["country"])
        assert {r.country for r in joined.collect()} == {"DE"}
        final = _plan(joined).partition("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in final and "Sort" not in final
