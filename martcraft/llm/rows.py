"""Rows whose ids are missing or repeated.

Operators that hand documents on tell rows apart by a number of their own, so that a missing
or repeated doc_id neither loses nor multiplies a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcraft.session import stored

#: Stands for a missing doc_id inside an operator, where ids are whole numbers; it sorts last.
NO_ID = (1 << 63) - 1


def known_id(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def with_missing_ids(result: DataFrame) -> DataFrame:
    """``result`` with null again where :func:`known_id` put its stand-in."""
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def numbered(docs: DataFrame) -> DataFrame:
    """Store ``docs`` as (row_id, row); stored, a row keeps its number however often it is read."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*docs.columns).alias("row")))
