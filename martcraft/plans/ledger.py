"""Revenue ledger with closed months.

Order rows keep arriving for months long gone, so a rebuilt mart restates figures that
were already reported.  The ledger posts such corrections to the month in which they
load instead: what a month once reported stays, and the postings of an order month add
up to its revenue in the daily mart.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.functions.money import cents_to_usd
from martcraft.operators.calendar import month_start
from martcraft.plans import enrich, marts, staging
from martcraft.plans.retail import workspace
from martcraft.session import prepare_session
from martcraft.sources.raw import read_raw_orders
from martcraft.sources.tables import list_names, path_exists

ENTRIES = "posting_month date, order_month date, lines_change bigint, cents_change bigint"
CLOSING_DIR = re.compile(r"^closed_through=(\d{4}-\d{2}-\d{2})-[0-9a-f]{32}$")


def posting_month(loaded_at: str) -> Column:
    """The month whose close first covers a row: months close at 03:00 on the first of the next,
    and rows loaded at that very time still belong to them."""
    moment = F.col(loaded_at) - F.expr("INTERVAL '3:00:00.000001' HOUR TO SECOND")
    return month_start(moment.cast("date"))


def monthly_changes(raw_orders: DataFrame) -> DataFrame:
    """What each posting month changes in the completed lines and revenue of each order month.

    A line's copies are reduced to the best one per posting month before the shuffle; a
    running minimum then tells which copy stood at each close.  Where that copy changed,
    the new one counts and the old one is taken back.
    """
    per_month = staging.clean_order_rows(raw_orders.where(F.col("loaded_at").isNotNull())) \
        .groupBy("order_line_id", posting_month("loaded_at").alias("posting_month")) \
        .agg(F.min(staging.copy_priority()).alias("best"))
    closes = Window.partitionBy("order_line_id").orderBy("posting_month")
    standing = per_month.withColumn("now", F.min("best").over(closes.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("before", F.lag("now").over(closes)) \
        .where(~F.col("now").eqNullSafe(F.col("before")))
    booked = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now.row").alias("row")),
                               F.struct(F.lit(-1).alias("sign"), F.col("before.row").alias("row"))))
    copies = standing.select("posting_month", booked.alias("copy")).select("posting_month", "copy.sign", "copy.row.*")
    lines = marts.completed_lines(enrich.revenue_lines(copies.where(staging.is_valid_line())))
    return _summed(lines.select(
        "posting_month", month_start("order_date").alias("order_month"), F.col("sign").cast("long").alias("lines_change"),
        (F.col("sign") * F.coalesce("line_revenue_cents", F.lit(0))).cast("long").alias("cents_change")))


def _summed(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy("posting_month", "order_month").agg(
        F.sum("lines_change").alias("lines_change"), F.sum("cents_change").alias("cents_change"))
    return totals.where((F.col("lines_change") != 0) | (F.col("cents_change") != 0))


class RevenueLedger:
    """The stored ledger: each closing adds one folder, and no folder is ever written again.

    A closing counts once its folder is complete, so one that was interrupted is simply
    repeated.  One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _closings(self) -> dict[str, dt.date]:
        found = {name: CLOSING_DIR.match(name) for name in list_names(self.spark, self.root)}
        return {name: dt.date.fromisoformat(match.group(1)) for name, match in found.items()
                if match and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS")}

    def closed_through(self) -> dt.date | None:
        """First day of the last closed month, or None before the first closing."""
        return max(self._closings().values(), default=None)

    def entries(self) -> DataFrame:
        """All entries posted so far, with revenue in whole cents."""
        folders = [f"{self.root}/{name}" for name in self._closings()]
        return self.spark.read.schema(ENTRIES).parquet(*folders) if folders else self.spark.createDataFrame([], ENTRIES)

    def read(self) -> DataFrame:
        """All entries as published, with revenue in USD."""
        return self.entries().select("posting_month", "order_month", "lines_change",
                                     cents_to_usd("cents_change").alias("revenue_change_usd"))

    def close(self, raw_orders: DataFrame, through: dt.date | None = None) -> DataFrame:
        """Post the months after the last closed one, up to ``through`` (any day of that month).

        By default that is the month of the latest load.  Changes to months already closed,
        such as rows delivered with an old load time, go to the first month that is open.
        """
        last = through.replace(day=1) if through else raw_orders.agg(F.max(posting_month("loaded_at"))).first()[0]
        closed = self.closed_through()
        if last is None or (closed and last <= closed):
            return self.read()
        due = monthly_changes(raw_orders).where(F.col("posting_month") <= F.lit(last))
        if closed:
            first_open = F.add_months(F.lit(closed), 1)
            posted = self.entries().select(first_open.alias("posting_month"), "order_month",
                                           (-F.col("lines_change")).alias("lines_change"),
                                           (-F.col("cents_change")).alias("cents_change"))
            due = _summed(due.withColumn("posting_month", F.greatest("posting_month", first_open)).unionByName(posted))
        due.write.parquet(f"{self.root}/closed_through={last}-{uuid.uuid4().hex}")
        return self.read()


def closed_month_revenue_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Close all months up to the latest load in ``folder`` and return the stored ledger."""
    prepare_session(spark)
    return RevenueLedger(spark, workspace(spark, folder, "revenue_ledger")).close(read_raw_orders(spark, folder))
