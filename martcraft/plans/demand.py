"""Units each product will sell in the next four weeks, to plan reorders.

Last month's units are a noisy guide for a product that sells a few pieces, and a year's
average lags behind a growing shop.  The forecast mixes last month's units with the average,
raised to the level at which the whole shop sells now.  How much each counts, and by how
much sales grow or shrink, is learned from how well each mix would have done in past months.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.plans.arrivals import PUBLICATION_HOUR, loaded_by
from martcraft.plans.marts import completed_lines
from martcraft.plans.retail import RetailPipeline
from martcraft.plans.staging import stage_orders
from martcraft.session import stored

DEFAULT_START = dt.date(2026, 6, 3)
PERIOD_DAYS = 28
#: Periods that make up the long-run average, and past periods that the mix is learned from.
LONG_RUN_PERIODS = 13
LEARNED_PERIODS = 3
#: Candidate mixes: the share of last month's units, and the growth on top.
RECENT_SHARES = (1.0, 0.75, 0.5, 0.25, 0.0)
GROWTH = (1.0, 0.7, 0.8, 0.9, 1.1, 1.2, 1.3)


def product_days(raw_orders: DataFrame) -> DataFrame:
    """(product_id, day, units) of the completed lines that name a product."""
    lines = completed_lines(stage_orders(raw_orders)).where(F.col("product_id").isNotNull())
    return lines.groupBy("product_id", F.col("created_at").cast("date").alias("day")).agg(F.sum("quantity").alias("units"))


def sales_before(days: DataFrame, start: dt.date, periods: int) -> DataFrame:
    """What was known of each product at ``start`` and at the begin of earlier periods.

    ``back`` tells how many periods before ``start`` the row looks from; ``recent`` is the
    period before that day, ``usual`` the average of up to a year at the shop's recent level,
    and ``ahead`` what the next period sold.  Products appear once they have sold something.
    """
    looking = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(periods))).alias("back"))
    age = F.datediff(F.date_sub(F.lit(start).cast("date"), F.col("back") * PERIOD_DAYS), "day")

    def units(first: int, last: int) -> Column:
        return F.coalesce(F.sum(F.when(age.between(first, last), F.col("units"))), F.lit(0))

    year = LONG_RUN_PERIODS * PERIOD_DAYS
    known = F.least(F.greatest(F.max(age) / PERIOD_DAYS, F.lit(1.0)), F.lit(float(LONG_RUN_PERIODS)))
    sales = stored(looking.groupBy("product_id", "back").agg(
        F.max(age).alias("first_sale"), units(1, PERIOD_DAYS).alias("recent"),
        (units(1, year) / known).alias("average"), units(1 - PERIOD_DAYS, 0).alias("ahead"))
        .where(F.col("first_sale") > 0))
    level = sales.groupBy("back").agg(  # one row per period
        F.coalesce(F.try_divide(F.sum("recent"), F.sum("average")), F.lit(1.0)).alias("level"))
    return sales.join(F.broadcast(level), "back") \
        .select("product_id", "back", "recent", (F.col("average") * F.col("level")).alias("usual"), "ahead")


def _mixed(share: float, growth: float) -> Column:
    return (F.col("recent") * share + F.col("usual") * (1 - share)) * growth


def best_mix(examples: DataFrame) -> tuple[float, float]:
    """The mix with the least absolute error over all examples; without any, last month's units."""
    mixes = list(product(RECENT_SHARES, GROWTH))
    errors = examples.agg(*[F.sum(F.abs(_mixed(*mix) - F.col("ahead"))).alias(f"e{i}") for i, mix in enumerate(mixes)]).first()
    return min(zip((e if e is not None else 0.0 for e in errors), range(len(mixes)), mixes))[2]


def forecast_demand(raw_orders: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """Previous, expected and actual units per product for the four weeks from ``start`` on.

    The forecast sees only rows loaded by the morning of ``start``; the actual units come
    from all rows.
    """
    known_at = dt.datetime.combine(start, dt.time(PUBLICATION_HOUR))
    known = sales_before(product_days(loaded_by(raw_orders, known_at)).where(F.col("day") < F.lit(start)),
                         start, LEARNED_PERIODS)
    share, growth = best_mix(known.where(F.col("back") > 0))
    ahead = F.datediff("day", F.lit(start).cast("date"))
    actual = product_days(raw_orders).where(ahead.between(0, PERIOD_DAYS - 1)) \
        .groupBy("product_id").agg(F.sum("units").alias("sold"))
    return known.where(F.col("back") == 0).join(actual, "product_id", "left").select(
        "product_id", F.col("recent").alias("previous_units"), _mixed(share, growth).cast("double").alias("expected_units"),
        F.coalesce("sold", F.lit(0)).cast("long").alias("actual_units"))


def product_demand_forecast(spark: SparkSession, folder: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Forecast of the units each product sells in the four weeks from ``start`` on."""
    return forecast_demand(RetailPipeline.from_folder(spark, folder).raw_orders, start)
