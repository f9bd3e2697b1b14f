"""Lookup joins of fact rows to dimension tables.

Dimensions here (customers, products) grow with the business, so no side is
forced into a broadcast.  The plan is a shuffle join that adaptive execution
turns into a broadcast when the dimension's measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and whose skewed partitions (a hot
customer or product) it splits, replicating the matching dimension rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH_FLAG = "_dim_matched"


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
                rename: dict[str, str] | None = None, match_flag: str | None = None) -> DataFrame:
    """Left-join ``columns`` of ``dim`` onto ``fact`` by exact equality of ``key``.

    The dimension must hold at most one row per key.  Unmatched facts get NULLs;
    with ``match_flag`` a boolean column tells matched rows apart even when the
    looked-up values are NULL.
    """
    rename = rename or {}
    dim_key = f"_dim_{key}"
    picked = [F.col(key).alias(dim_key)] + [F.col(c).alias(rename.get(c, c)) for c in columns]
    if match_flag:
        picked.append(F.lit(True).alias(match_flag))
    right = dim.select(*picked)
    joined = fact.join(right, fact[key] == right[dim_key], "left").drop(dim_key)
    if match_flag:
        joined = joined.withColumn(match_flag, F.coalesce(F.col(match_flag), F.lit(False)))
    return joined


def unmatched_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti-join)."""
    parents = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return (child.where(F.col(child_key).isNotNull())
            .join(parents, F.col(child_key) == F.col("_parent_key"), "left_anti"))
