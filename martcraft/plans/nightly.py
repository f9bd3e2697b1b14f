"""The nightly build: stage, enrich, build and store both marts, fold the customer
history, run the 25 data tests, then the five health checks with their audit rows.

The enriched lines are checkpointed once (in the cluster's checkpoint folder)
so the marts, tests and monitors all read the same materialized lines instead
of re-running staging for every consumer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.plans.health import run_health_checks
from martcraft.plans.history import build_history
from martcraft.plans.marts import DEFAULT_AS_OF
from martcraft.plans.retail import RetailPipeline, workspace
from martcraft.plans.quality import test_report
from martcraft.sources.tables import overwrite_table


def run_nightly(spark: SparkSession, folder: str, root: str, as_of=DEFAULT_AS_OF,
                checked_at: dt.datetime | None = None,
                checkpoint_fallback: str | None = None, raise_on_failure: bool = True) -> DataFrame:
    """Run every step and return one summary row per built table, test and check.

    Tables are stored under ``root``.  All tests and checks run even when some
    fail; their verdicts are in the summary and the health audit log.  A failing
    health check raises once all of that is stored, unless ``raise_on_failure`` is off.
    """
    checked_at = checked_at or dt.datetime.now()
    pipe = RetailPipeline.from_folder(spark, folder, as_of=as_of)
    pipe.materialize(checkpoint_fallback)
    relations = pipe.published()
    for name, df in relations.items():
        df.createOrReplaceTempView(name)

    daily = overwrite_table(relations["mart_daily_revenue"], f"{root}/mart_daily_revenue")
    clv = overwrite_table(relations["mart_customer_lifetime_value"],
                          f"{root}/mart_customer_lifetime_value")
    pipe.daily_revenue, pipe.customer_lifetime_value = daily, clv  # tests read what was published
    history = build_history(spark, pipe.raw_customers, f"{root}/customer_history")
    tests = overwrite_table(test_report(pipe), f"{root}/data_test_report")
    health = run_health_checks(pipe, f"{root}/pipeline_health", checked_at, raise_on_failure)

    built = [("mart_daily_revenue", daily), ("mart_customer_lifetime_value", clv),
             ("customer_history", history)]
    summary = [tables.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("build").alias("step"), F.lit(name).alias("name"), F.lit("built").alias("status"),
        "value") for name, tables in built]
    summary.append(tests.select(F.lit("data_test").alias("step"), F.col("test_name").alias("name"),
                                "status", F.col("failures").cast("double").alias("value")))
    summary.append(health.select(F.lit("health_check").alias("step"),
                                 F.col("check_name").alias("name"), "status",
                                 F.col("metric_value").alias("value")))
    out = summary[0]
    for part in summary[1:]:
        out = out.unionByName(part)
    return out


def nightly_build(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly build over the extracts in ``folder``; failures are told in its summary."""
    root = workspace(spark, folder, "nightly")
    return run_nightly(spark, folder, root,
                       checkpoint_fallback=workspace(spark, folder, "_checkpoints"), raise_on_failure=False)

