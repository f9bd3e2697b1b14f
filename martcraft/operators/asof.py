"""As-of lookup: the value that was last observed on or before a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_last_observed(facts: DataFrame, day: str, key: str, observed: DataFrame, observed_day: str,
                       value: str) -> DataFrame:
    """``facts`` with ``value`` as last observed for their ``key`` on or before ``day``.

    ``observed`` is sparse: days without an observation take the latest one before them, and
    days before the first have none.  Missing values are no observations; of several on one
    day the highest counts.  The observations are spread over the calendar first, so facts
    meet them in a plain equality join, however long the gaps; days after the last
    observation look it up under that day.
    """
    known = observed.where(F.col(value).isNotNull() & F.col(observed_day).isNotNull()) \
        .groupBy(F.col(key).alias("_key"), F.col(observed_day).alias("_from")).agg(F.max(value).alias(value))
    end = known.agg(F.max("_from")).first()[0]
    following = F.lead("_from").over(Window.partitionBy("_key").orderBy("_from"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(end).cast("date"))
    daily = known.withColumn("_until", until).select(
        "_key", value, F.explode(F.sequence("_from", "_until")).alias("_day"))
    on = (F.col(key) == F.col("_key")) & (F.least(F.col(day), F.lit(end).cast("date")) == F.col("_day"))
    return facts.join(daily, on, "left").drop("_key", "_day")
