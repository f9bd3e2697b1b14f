"""Raw values that staging cannot read.

Staging turns an unreadable number, date or time into a missing one, which costs the whole
line.  This audit lists each such value, and can stop the caller before anything is built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.functions.parsing import parse_event_time, parse_iso_date, parse_iso_date_midnight, \
    parse_iso_datetime, strip_money_symbols
from martcraft.plans.retail import RetailPipeline
from martcraft.session import stored

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: Sources are known to send order times that cannot be read; they do not stop a build.
TOLERATED = ("created_at",)


class UnreadableValues(RuntimeError):
    """Raised to the caller when a delivery holds values that cannot be read."""


def _is_whole_number(c: str) -> Column:
    text = F.trim(c)
    return text.rlike(WHOLE_NUMBER) & text.try_cast("int").isNotNull()


def _readable() -> dict[str, dict[str, Column]]:
    """Per raw table, whether the value of each typed column can be read."""
    return {
        "raw_orders": {"quantity": _is_whole_number("quantity"),
                       "unit_price": F.trim("unit_price").rlike(NUMBER),
                       "created_at": parse_event_time("created_at").isNotNull()},
        "raw_customers": {"signup_date": parse_iso_date("signup_date").isNotNull(),
                          "updated_at": F.coalesce(parse_iso_datetime("updated_at"),
                                                   parse_iso_date_midnight("updated_at")).isNotNull()},
        "raw_products": {"unit_price_raw": F.trim(strip_money_symbols("unit_price_raw")).rlike(NUMBER)},
    }


def unreadable_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(relation, column_name, value, row_count) for every value that cannot be read.

    Each table is scanned once for all its columns.  Missing values are not unreadable,
    empty ones are.
    """
    parts = []
    for relation, columns in _readable().items():
        faults = F.array(*[F.when(F.col(c).isNotNull() & ~readable, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                           for c, readable in columns.items()])
        found = tables[relation].select(F.explode(F.filter(faults, lambda x: x.isNotNull())).alias("fault"))
        parts.append(found.groupBy(F.lit(relation).alias("relation"), "fault.column_name", "fault.value")
                     .agg(F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def unreadable_raw_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every unreadable raw value of the extracts in ``folder``; see :func:`require_readable`."""
    pipe = RetailPipeline.from_folder(spark, folder)
    return unreadable_values({"raw_orders": pipe.raw_orders, "raw_customers": pipe.raw_customers,
                              "raw_products": pipe.raw_products})


def require_readable(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the caller with ``UnreadableValues`` if a column outside ``TOLERATED`` cannot be read.

    Returns the report otherwise, so a build can begin with this step.
    """
    report = stored(unreadable_raw_values(spark, folder))
    serious = report.where(~F.col("column_name").isin(*TOLERATED))
    total = serious.agg(F.count(F.lit(1)), F.sum("row_count")).first()
    if total[0]:
        worst = ", ".join(f"{r.relation}.{r.column_name} {r.value!r}" for r in serious.orderBy(F.desc("row_count")).limit(5).collect())
        raise UnreadableValues(f"{total[0]} unreadable values in {total[1]} rows, such as {worst}")
    return report
