"""Review of a rebuilt lifetime-value mart before it is published."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from martcraft import schemas
from martcraft.operators.difference import PART, changed_rows, in_parts

KEY = "customer_id"
#: Customers per part; parts are what is compared as a whole.
PART_ROWS = 50_000


def store_build(mart: DataFrame, path: str, parts: int) -> DataFrame:
    """Store a build of the mart for comparison; builds to be compared have the same ``parts``."""
    in_parts(mart.select(*schemas.CLV_COLUMNS), KEY, parts).repartition(PART).write.mode("errorifexists") \
        .partitionBy(PART).parquet(path)
    return mart.sparkSession.read.parquet(path)


def parts_for(customers: int) -> int:
    return max(16, math.ceil(customers / PART_ROWS))


def build_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every customer that was added, removed or changed between two stored builds."""
    return changed_rows(old, new, KEY, schemas.CLV_COLUMNS).selectExpr(
        KEY, "change", "changed_columns", "old.lifetime_revenue_usd AS old_revenue_usd",
        "new.lifetime_revenue_usd AS new_revenue_usd")
