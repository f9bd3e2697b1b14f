"""Keep-one-row-per-key operators.

All of them rank rows with ``row_number`` over a window partitioned by the key
and keep rank 1.  Spark plans ``rank == 1`` as a partial ``WindowGroupLimit``
before the shuffle and a final one after it, so even a key holding a large
share of all rows reaches the exchange as at most one row per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_COL = "_rank_in_key"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def rank_within_key(df: DataFrame, keys: Sequence[str | Column],
                    order: Sequence[Column], rank_col: str = RANK_COL) -> DataFrame:
    """Add the 1-based position of each row within its key under ``order``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key under ``order`` (ties must be broken by ``order``)."""
    return (rank_within_key(df, keys, order)
            .where(F.col(RANK_COL) == 1)
            .drop(RANK_COL))


def keep_latest(df: DataFrame, key: str, ts: str, tie_breakers: Sequence[str]) -> DataFrame:
    """Newest row per key, unreadable (NULL) times last, then the smallest row."""
    order = [F.col(ts).desc_nulls_last(), *asc_nulls_last(tie_breakers)]
    return keep_first(df, [key], order)


def keep_highest(df: DataFrame, key: str, value: str, tie_breakers: Sequence[str]) -> DataFrame:
    """Row with the highest ``value`` per key, NULL values last, then the smallest row."""
    order = [F.col(value).desc_nulls_last(), *asc_nulls_last(tie_breakers)]
    return keep_first(df, [key], order)


def merge_on_match_key(df: DataFrame, match_key: str, order: Sequence[Column]) -> DataFrame:
    """Keep one row per non-NULL ``match_key`` and every row whose key is NULL.

    Rows without a key are split off before the window: they never compete, and
    keeping them out of the shuffle stops them from piling into one task.
    """
    keyed = keep_first(df.where(F.col(match_key).isNotNull()), [match_key], order)
    unkeyed = df.where(F.col(match_key).isNull())
    return keyed.unionByName(unkeyed)


def ascending_key(c: str | Column) -> list[Column]:
    """Struct fields sorting ``c`` ascending with NULLs last under ``min``."""
    column = F.col(c) if isinstance(c, str) else c
    return [column.isNull(), column]


def descending_time_key(c: str | Column) -> list[Column]:
    """Struct fields sorting a timestamp descending with NULLs last under ``min``."""
    column = F.col(c) if isinstance(c, str) else c
    return [column.isNull(), -F.unix_micros(column.cast("timestamp"))]


def priority_struct(key_fields: Sequence[Column], payload: Sequence[str]) -> Column:
    """A struct whose natural order is the priority order (smallest is best),
    carrying ``payload`` columns so that ``min`` returns the best row itself.

    ``min`` over it is an ordinary aggregate, so "best row per key" can be
    combined map-side, maintained in streaming state, or taken over a running
    window, all with the same priority as ``keep_first``.
    """
    fields = [f.alias(f"_p{i}") for i, f in enumerate(key_fields)]
    return F.struct(*fields, *([F.struct(*[F.col(c) for c in payload]).alias("row")] if payload else []))
