"""Health monitoring: five one-row metrics, their verdicts and the audit log,
plus the volume checks applied to every day and every delivered extract."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.functions.parsing import parse_event_time, wall_clock
from martcraft.operators.calendar import trailing_window
from martcraft.operators.monitors import HealthCheck, judge, metric_row
from martcraft.operators.rollups import conditional_rate, count_if
from martcraft.plans.marts import DEFAULT_AS_OF, completed_lines
from martcraft.plans.quality import user_violations
from martcraft.plans.retail import RetailPipeline, workspace
from martcraft.schemas import HEALTH_LOG_SCHEMA
from martcraft.session import stored
from martcraft.sources.tables import append_table

# Volume window: the 28 days before the latest day, and the accepted ratio.
TRAILING_DAYS = 28
VOLUME_BOUNDS = (0.5, 2.0)
FRESHNESS_MAX_DAYS = 2.0
EMAIL_NULL_MAX = 0.15
ORPHAN_MAX = 0.05


class HealthCheckFailed(RuntimeError):
    """Raised to the caller when at least one health check fails."""


def freshness_metric(daily: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    latest = F.max("date_day")
    return metric_row(daily, F.datediff(F.lit(as_of).cast("date"), latest),
                      F.concat(F.lit("latest revenue date: "), F.date_format(latest, "yyyy-MM-dd")))


def lines_per_day(order_lines: DataFrame) -> DataFrame:
    return completed_lines(order_lines).groupBy(F.col("order_date").alias("date_day")) \
        .agg(F.count(F.lit(1)).alias("order_lines"))


def volume_metric(order_lines: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Latest day's completed lines over the average of the present days before it:
    the per-day volume check read at the greatest day (one row even when empty)."""
    return metric_row(daily_volume(order_lines, days), F.max_by("ratio", "date_day"),
                      F.lit(f"latest day vs trailing {days}-day avg order-line count"))


def revenue_null_metric(daily: DataFrame) -> DataFrame:
    return metric_row(daily, conditional_rate(F.col("revenue_usd").isNull()),
                      F.lit("share of mart_daily_revenue rows with null revenue"))


def email_null_metric(clv: DataFrame) -> DataFrame:
    return metric_row(clv, conditional_rate(F.col("email").isNull()),
                      F.lit("share of CLV rows with null email"))


def orphan_metric(order_lines: DataFrame) -> DataFrame:
    return metric_row(order_lines, conditional_rate(F.col("is_orphan_order")),
                      F.lit("share of order lines with no matching customer"))


def health_checks(pipe: RetailPipeline) -> list[HealthCheck]:
    rel = pipe.published()
    daily, clv = rel["mart_daily_revenue"], rel["mart_customer_lifetime_value"]
    return [
        HealthCheck("freshness_days_stale", freshness_metric(daily, pipe.as_of),
                    upper=FRESHNESS_MAX_DAYS),
        HealthCheck("volume_latest_vs_trailing_avg", volume_metric(pipe.revenue_lines),
                    lower=VOLUME_BOUNDS[0], upper=VOLUME_BOUNDS[1]),
        HealthCheck("null_rate_revenue", revenue_null_metric(daily), upper=0.0),
        HealthCheck("null_rate_customer_email", email_null_metric(clv), upper=EMAIL_NULL_MAX),
        HealthCheck("orphan_order_rate", orphan_metric(pipe.customer_lines), upper=ORPHAN_MAX),
    ]


def user_monitor(pipe: RetailPipeline, name: str, query: str, upper: float) -> HealthCheck:
    """A check of one number, given by SQL that names the published relations in braces."""
    return HealthCheck(name, measured(pipe, query, F.first("metric_value")), upper=upper)


def measured(pipe: RetailPipeline, query: str, metric) -> DataFrame:
    """One row with ``metric`` over a user's query; without a value if the query fails.

    It runs at once, so that an error in one query does not keep the others from running.
    """
    value, detail = None, "user-defined"
    try:
        found = user_violations(pipe.spark, pipe.published(), query)
        value = found.toDF("metric_value", *found.columns[1:]).agg(metric.cast("double")).first()[0]
    except PySparkException as error:
        detail = f"the query failed: {str(error).splitlines()[0]}"
    return pipe.spark.createDataFrame([(value, detail)], "metric_value double, detail string")


def run_health_checks(pipe: RetailPipeline, log_path: str, checked_at: dt.datetime | None = None,
                      raise_on_failure: bool = True,
                      checks: list[HealthCheck] | None = None) -> DataFrame:
    """Judge ``checks`` (the five standard ones by default), append them to the audit log in
    one write and return them.

    The verdicts are computed once and written with a single ``checked_at``;
    earlier log rows are left untouched.  A failing check raises ``HealthCheckFailed``
    after the rows are logged, unless ``raise_on_failure`` is off.
    """
    checked_at = checked_at or dt.datetime.now()
    verdicts = judge(health_checks(pipe) if checks is None else checks, checked_at).select(
        *[F.col(f.name).cast(f.dataType) for f in HEALTH_LOG_SCHEMA.fields])
    log = append_table(verdicts, log_path)
    this_run = log.where(F.col("checked_at") == wall_clock(checked_at))
    if raise_on_failure:
        failed = this_run.where(F.col("status") != "PASS").count()
        if failed:
            raise HealthCheckFailed(f"{failed} health check(s) failed at {checked_at}")
    return this_run


def daily_volume(order_lines: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Every day's completed lines against the average of the present days before it."""
    per_day = lines_per_day(order_lines)
    trailing = trailing_window(per_day, "date_day", 1, days,
                               [F.avg("order_lines").alias("trailing_avg")])
    ratio = F.try_divide(F.col("order_lines").cast("double"), F.col("trailing_avg"))
    lo, hi = VOLUME_BOUNDS
    return (per_day.join(trailing, "date_day", "left")
            .withColumn("ratio", ratio)
            .select("date_day", F.col("order_lines").cast("long").alias("order_lines"),
                    "trailing_avg", "ratio",
                    F.when(F.col("ratio").isNotNull(),
                           (F.col("ratio") >= lo) & (F.col("ratio") <= hi)).alias("within_bounds")))


def load_volume(raw_orders: DataFrame, loads: int = TRAILING_DAYS) -> DataFrame:
    """Per delivered extract (distinct ``loaded_at``): rows, distinct lines, late rows,
    and rows against the average of up to ``loads`` previous extracts.

    The trailing window runs over the per-load rollup, one row per delivery,
    so its single ordered partition stays small whatever the data volume.
    """
    event_day = parse_event_time("created_at").cast("date")
    late = F.datediff(F.col("loaded_at").cast("date"), event_day) >= 2
    per_load = raw_orders.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct("order_line_id").alias("distinct_lines"),
        count_if(F.coalesce(late, F.lit(False))).alias("late_rows"))
    previous = Window.orderBy("loaded_at").rowsBetween(-loads, -1)
    return per_load.select(
        "loaded_at", F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("distinct_lines").cast("long").alias("distinct_lines"),
        F.col("late_rows").cast("long").alias("late_rows"),
        F.avg("raw_rows").over(previous).alias("trailing_avg"),
    ).withColumn("ratio", F.try_divide(F.col("raw_rows").cast("double"), F.col("trailing_avg")))


# --------------------------------------------------------------------------- jobs

def _metric_job(spark: SparkSession, folder: str, name: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    pipe = RetailPipeline.from_folder(spark, folder, as_of=as_of)
    return {c.name: c for c in health_checks(pipe)}[name].metric


def freshness_days_stale(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days between the run date and the latest day of the daily revenue mart."""
    return _metric_job(spark, folder, "freshness_days_stale", as_of)


def volume_latest_vs_trailing_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Latest day's completed lines against the trailing 28-day average."""
    return _metric_job(spark, folder, "volume_latest_vs_trailing_avg")


def null_rate_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Share of daily revenue rows with NULL revenue."""
    return _metric_job(spark, folder, "null_rate_revenue")


def null_rate_customer_email(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lifetime-value rows without an email."""
    return _metric_job(spark, folder, "null_rate_customer_email")


def orphan_order_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of enriched lines no customer account claims."""
    return _metric_job(spark, folder, "orphan_order_rate")


def health_check_log(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                     checked_at: dt.datetime | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Judge the five checks and append them to the audit log; returns this run's rows.

    ``checked_at`` defaults to the start of the run.  This is the report, which comes back
    whatever it says; with ``raise_on_failure`` it stops the caller as
    :func:`run_health_checks` does.
    """
    checked_at = checked_at or dt.datetime.now()
    pipe = RetailPipeline.from_folder(spark, folder, as_of=as_of)
    pipe.materialize_revenue()
    return run_health_checks(pipe, workspace(spark, folder, "pipeline_health"), checked_at, raise_on_failure)


#: Tests and monitors of the customer and catalog teams: SQL over the published relations.
TEAM_TESTS = {
    "customer_without_country": "SELECT * FROM {stg_customers} WHERE country = 'Unknown'",
    "order_before_signup": "SELECT l.order_line_id FROM {int_order_lines} l JOIN {stg_customers} c "
                           "ON l.customer_id = c.customer_id WHERE l.order_date < c.signup_date",
}
TEAM_MONITORS = {
    "pending_line_rate": ("SELECT avg(CASE WHEN status = 'pending' THEN 1.0D ELSE 0.0D END) FROM {int_order_lines}", 0.05),
    "uncategorized_product_rate":
        ("SELECT avg(CASE WHEN category = 'Uncategorized' THEN 1.0D ELSE 0.0D END) FROM {stg_products}", 0.02),
}


def user_defined_checks(spark: SparkSession, folder: str, tests: dict[str, str] | None = None,
                        monitors: dict[str, tuple[str, float]] | None = None,
                        raise_on_failure: bool = False) -> DataFrame:
    """Run users' tests (no rows may come back) and monitors (one number up to a limit).

    All are evaluated; one whose query has an error fails without a value.  The monitors'
    results go to the health audit log, and with ``raise_on_failure`` any failure raises
    ``HealthCheckFailed`` afterwards.
    """
    started = dt.datetime.now()
    pipe = RetailPipeline.materialized(spark, folder)
    relations = pipe.published()
    rows = []
    for name, query in (TEAM_TESTS if tests is None else tests).items():
        rows.append(measured(pipe, query, F.count(F.lit(1))).select(
            F.lit(name).alias("check_name"), F.lit("test").alias("kind"), "metric_value",
            F.when(F.col("metric_value") == 0, "PASS").otherwise("FAIL").alias("status")))
    checks = [user_monitor(pipe, name, query, upper)
              for name, (query, upper) in (TEAM_MONITORS if monitors is None else monitors).items()]
    if checks:
        logged = run_health_checks(pipe, workspace(spark, folder, "pipeline_health"), started,
                                   raise_on_failure=False, checks=checks)
        rows.append(logged.select("check_name", F.lit("monitor").alias("kind"), "metric_value", "status"))
    report = stored(reduce(DataFrame.unionByName, rows))
    if raise_on_failure and (failed := report.where(F.col("status") != "PASS").count()):
        raise HealthCheckFailed(f"{failed} user-defined check(s) failed")
    return report


def daily_volume_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The volume check applied to every day with completed lines."""
    return daily_volume(RetailPipeline.from_folder(spark, folder).revenue_lines)


def load_volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct lines and late rows per delivered order extract against the trailing loads."""
    return load_volume(RetailPipeline.from_folder(spark, folder).raw_orders)
