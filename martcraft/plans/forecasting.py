"""Learned forecasts with Spark ML: customer value and expected daily volume.

* ``predicted_customer_value``: gradient-boosted trees learn a customer's
  completed revenue over the next 90 days from recency, frequency, spend and
  tenure features.  Training examples use an earlier cutoff whose 90-day
  outcome is fully observed; the model then scores every customer at the
  reporting date.  Features are one aggregation per customer, so the model
  scales with customers, not order lines.
* ``expected_daily_volume``: a log-linear model of completed lines per day
  from the weekday and the recent level (trailing 28-day average), fitted on
  the daily counts (one row per day); its expectation is a sharper volume
  baseline than the trailing average alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.functions.money import cents_to_usd
from martcraft.operators.calendar import trailing_window
from martcraft.plans.health import TRAILING_DAYS, lines_per_day
from martcraft.plans.marts import DEFAULT_AS_OF, attributable_lines
from martcraft.plans.retail import RetailPipeline
from martcraft.session import stored

HORIZON_DAYS = 90
FEATURES = ("recency_days", "tenure_days", "orders", "revenue", "avg_order_value",
            "orders_90d", "revenue_90d", "orders_365d", "active_days")
FORECAST_DAYS = 7


def orders_by_day(lines: DataFrame) -> DataFrame:
    """Revenue of each customer's orders per day: all that the features and outcomes are made of."""
    return lines.groupBy("customer_id", "order_id", "order_date").agg(
        F.sum("line_revenue_cents").alias("line_revenue_cents"))


def customer_features(lines: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Value features of every customer from the history up to ``cutoff``.

    For a customer without orders recency counts from signup, and all else is zero.
    Orders are summed up first, which counts them without a copy of the lines for each
    count and spreads those of one customer over many tasks.
    """
    c = F.lit(cutoff).cast("date")
    hist = lines.where(F.col("order_date") <= c)
    in_days = F.datediff(c, F.col("order_date"))
    per_order = hist.groupBy("customer_id", "order_id").agg(
        F.min(in_days).alias("age"), F.sum("line_revenue_cents").alias("cents"),
        F.sum(F.when(in_days < HORIZON_DAYS, F.col("line_revenue_cents"))).alias("cents_90d"))
    active_days = hist.select("customer_id", "order_date").distinct().groupBy("customer_id").agg(
        F.count("order_date").alias("active_days"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.min("age").alias("recency_days"),
        F.count("order_id").alias("orders"),
        (F.sum("cents") / 100.0).alias("revenue"),
        F.count(F.when(F.col("age") < HORIZON_DAYS, F.col("order_id"))).alias("orders_90d"),
        (F.coalesce(F.sum("cents_90d"), F.lit(0)) / 100.0).alias("revenue_90d"),
        F.count(F.when(F.col("age") < 365, F.col("order_id"))).alias("orders_365d")) \
        .join(active_days, "customer_id")
    profile = customers.select("customer_id",
                               F.datediff(c, F.col("signup_date")).alias("tenure_days"))
    out = (profile.join(per_customer, "customer_id", "left")
           .withColumn("recency_days", F.coalesce("recency_days", "tenure_days"))
           .withColumn("avg_order_value", F.col("revenue") / F.col("orders")))
    return out.select("customer_id", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f)
                                       for f in FEATURES])


def future_revenue(lines: DataFrame, cutoff: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    c = F.lit(cutoff).cast("date")
    window = lines.where((F.col("order_date") > c) & (F.col("order_date") <= F.date_add(c, days)))
    return window.groupBy("customer_id").agg(
        (F.sum("line_revenue_cents") / 100.0).alias("future_revenue"))


def training_examples(lines: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    # Customers who had not signed up by the cutoff teach nothing about it.
    feats = customer_features(lines, customers, cutoff).where(
        (F.col("tenure_days") >= 0) | (F.col("orders") > 0))
    label = future_revenue(lines, cutoff)
    return feats.join(label, "customer_id", "left").withColumn(
        "label", F.log1p(F.coalesce(F.col("future_revenue"), F.lit(0.0))))


def value_model(seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4,
                       stepSize=0.1, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def predict_customer_value(order_lines: DataFrame, stg_customers: DataFrame,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Forecast completed revenue over the next 90 days for every customer.

    Without an order so far, lifetime revenue is zero and days_since_last_order NULL.
    """
    # Stored, as the features at both dates and the outcomes read the orders, and the trees
    # read the examples more than once.
    lines = stored(orders_by_day(attributable_lines(order_lines)))
    train_cutoff = as_of - dt.timedelta(days=HORIZON_DAYS)
    model = value_model().fit(stored(training_examples(lines, stg_customers, train_cutoff)))
    scored = model.transform(customer_features(lines, stg_customers, as_of))
    history = lines.where(F.col("order_date") <= F.lit(as_of)).groupBy("customer_id").agg(
        F.sum("line_revenue_cents").alias("_cents"))
    out = scored.join(history, "customer_id", "left").select(
        "customer_id",
        F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("predicted_revenue_90d"),
        cents_to_usd(F.coalesce("_cents", F.lit(0))).alias("lifetime_revenue_usd"),
        F.when(F.col("orders") > 0, F.col("recency_days")).cast("long").alias("days_since_last_order"),
        F.col("orders").cast("long").alias("total_orders"))
    return out


def daily_volume_features(per_day: DataFrame, days: DataFrame) -> DataFrame:
    """Features of each day in ``days``: weekday and the recent level, the log of the
    average count over the present days among the 28 before it."""
    trailing = trailing_window(per_day, "date_day", 1, TRAILING_DAYS,
                               [F.avg("order_lines").alias("trailing_avg")])
    return (days.join(trailing, "date_day", "left")
            .withColumn("weekday", (F.dayofweek("date_day") - 1).cast("double"))
            .withColumn("level", F.log(F.col("trailing_avg"))))


def volume_model() -> Pipeline:
    weekday = OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=True)
    assembler = VectorAssembler(inputCols=["weekday_vec", "level"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0)
    return Pipeline(stages=[weekday, assembler, lr])


def expected_volume(order_lines: DataFrame, forecast_days: int = FORECAST_DAYS,
                    as_of: dt.date = DEFAULT_AS_OF, train_until: dt.date | None = None) -> DataFrame:
    """Expected completed lines per day from the weekday and the recent level.

    A log-linear model learns how a day's count relates to the average of the
    present days among the 28 before it and to its weekday, fitted on the days
    up to ``train_until`` (default ``as_of``; later days only hold lines from
    misdated source clocks).  Every day with lines gets its expected count, and
    the ``forecast_days`` days after ``as_of`` without lines are forecast with
    ``order_lines`` NULL.  Days with no earlier day in their window have no
    expectation.
    """
    per_day = stored(lines_per_day(order_lines))  # read by each step of the fit and by the forecast
    train_until = train_until or as_of
    ahead = per_day.sparkSession.range(1, forecast_days + 1).select(
        F.date_add(F.lit(as_of).cast("date"), F.col("id").cast("int")).alias("date_day"),
        F.lit(None).cast("long").alias("order_lines")).join(per_day, "date_day", "left_anti")
    features = daily_volume_features(per_day, per_day.unionByName(ahead))
    train = (features.where((F.col("date_day") <= F.lit(train_until))
                            & F.col("level").isNotNull() & F.col("order_lines").isNotNull())
             .withColumn("label", F.log(F.col("order_lines").cast("double"))))
    if train.limit(1).count() == 0:
        return features.select("date_day", F.col("order_lines").cast("long"),
                               F.lit(None).cast("double").alias("expected_lines"),
                               F.lit(None).cast("double").alias("ratio"))
    model = volume_model().fit(train)
    scored = model.transform(features.where(F.col("level").isNotNull()))
    expected = F.exp(F.col("prediction"))
    fitted = scored.select("date_day", expected.alias("expected_lines"))
    return features.join(fitted, "date_day", "left").select(
        "date_day", F.col("order_lines").cast("long").alias("order_lines"), "expected_lines",
        F.try_divide(F.col("order_lines").cast("double"), F.col("expected_lines")).alias("ratio"))


def predicted_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Learned 90-day revenue forecast per customer from order history and profile."""
    pipe = RetailPipeline.from_folder(spark, folder)
    pipe.stg_customers = stored(pipe.stg_customers)  # read with the orders and at both dates
    return predict_customer_value(pipe.customer_lines, pipe.stg_customers, pipe.as_of)


def expected_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Learned expected completed lines per day with weekday pattern and trend."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return expected_volume(pipe.revenue_lines, as_of=pipe.as_of)
