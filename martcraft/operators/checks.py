"""Data tests: each returns the violating rows, and an empty result passes.

``failure_counts`` evaluates many row-level rules of one relation in a single
aggregation, so a test suite reads each relation once instead of once per
rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Values that one task counts, when nearly all are different.
VALUES_PER_TASK = 500_000


def duplicated_values(df: DataFrame, column: str, rows: int | None = None) -> DataFrame:
    """``(value, n)`` for every non-NULL value occurring in more than one row.

    Given the number of ``rows``, it takes as many tasks as keep the values of each few; Spark
    would choose them by the bytes of compressed keys, which tell little of the memory needed.
    """
    values = df.where(F.col(column).isNotNull()).select(column)
    if rows is not None:
        values = values.repartition(math.ceil(rows / VALUES_PER_TASK) or 1, column)
    return (values.groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def unexpected_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """``(value, n)`` for non-NULL values outside ``accepted`` (exact comparison)."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def union_violations(*dfs: DataFrame) -> DataFrame:
    """Stack violation sets, padding columns one of them lacks with NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``(column_name, null_rows)``, from a single scan."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, null_rows)")


def status_of(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def gap_at_least(a: Column, b: Column, tolerance: Column) -> Column:
    """True when ``|a - b| >= tolerance``; NULL inputs never fail."""
    return F.coalesce(F.abs(a - b) >= tolerance, F.lit(False))
