"""Calendar-window operators over day-keyed tables.

A trailing window over days is computed by sending each day's values to the
days whose window contains it (``explode`` of a small offset range) and
aggregating per target day.  That is a normal distributed aggregation: unlike a
window function without ``partitionBy`` it never gathers the table into one
task, and absent days simply contribute nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trailing_window(df: DataFrame, day: str, first_offset: int, last_offset: int,
                    aggs: Sequence[Column]) -> DataFrame:
    """Aggregate, for every row's day ``d``, the rows dated ``d-last .. d-first``.

    ``df`` is read once; each row is replicated to ``last - first + 1`` target
    days.  Returns ``(day, *aggs)`` for every target day that received rows.
    Aggregations refer to the original column names of ``df``.
    """
    offsets = F.sequence(F.lit(first_offset), F.lit(last_offset))
    spread = (df.withColumn("_offset", F.explode(offsets))
              .withColumn("_target_day", F.date_add(F.col(day), F.col("_offset"))))
    return (spread.groupBy("_target_day").agg(*aggs)
            .withColumnRenamed("_target_day", day))


def month_start(c: str | Column) -> Column:
    column = F.col(c) if isinstance(c, str) else c
    return F.trunc(column, "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
