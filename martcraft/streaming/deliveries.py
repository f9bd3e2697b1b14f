"""Watch over the extract feeds: which expected deliveries did not come.

Order loads are due every day, CRM and catalog extracts on the first of every month.  All
feeds are read as one stream, and each tells the time for the others: once any feed has
delivered for a later day, a delivery still missing is overdue.  A feed that has stopped
is therefore noticed without waiting for it to come back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.operators.calendar import month_start, months_between_starts
from martcraft.sources.raw import RAW_SCHEMAS
from martcraft.streaming.batches import BatchLog

#: Per feed, the column that dates a delivery, and whether one is due daily or monthly.
FEEDS = {
    "raw_orders": ("loaded_at", "daily"),
    "raw_customers": ("extract_date", "monthly"),
    "raw_catalog_extracts": ("extract_date", "monthly"),
}
DELIVERIES = "feed string, delivered_on date"
ALERTS = "feed string, missed_from date"


def delivery_dates(rows: DataFrame, feed: str) -> DataFrame:
    """(feed, delivered_on) of raw rows."""
    return rows.select(F.lit(feed).alias("feed"), F.col(FEEDS[feed][0]).cast("date").alias("delivered_on"))


def _missed_between(last: Column, following: Column, monthly: Column) -> tuple[Column, Column]:
    """First due date after ``last``, and the number of due dates before ``following``."""
    end = F.date_sub(following, 1)
    first = F.when(monthly, F.add_months(month_start(last), 1)).otherwise(F.date_add(last, 1))
    count = F.when(monthly, months_between_starts(month_start(end), month_start(last))).otherwise(F.datediff(end, last))
    return first, count


def missed_deliveries(deliveries: DataFrame, today: dt.date | None = None) -> DataFrame:
    """One row per run of missed due dates: feed, missed_from, missed_deliveries, resumed_on.

    A due date counts as missed once some feed has delivered for a later day, or once it
    lies before ``today``.  Repeated deliveries change nothing.  The windows hold one row
    per feed and day.
    """
    days = deliveries.where(F.col("delivered_on").isNotNull()).select("feed", "delivered_on").distinct()
    latest = days.agg(F.greatest(F.max("delivered_on"), F.lit(today).cast("date")).alias("latest"))
    following = F.lead("delivered_on").over(Window.partitionBy("feed").orderBy("delivered_on"))
    monthly = F.col("feed").isin([feed for feed, (_, due) in FEEDS.items() if due == "monthly"])
    first, count = _missed_between(F.col("delivered_on"), F.coalesce("resumed_on", "latest"), monthly)
    return days.withColumn("resumed_on", following).join(F.broadcast(latest)) \
        .select("feed", first.alias("missed_from"), count.cast("long").alias("missed_deliveries"), "resumed_on") \
        .where(F.col("missed_deliveries") > 0)


class DeliveryWatch:
    """What the watch remembers: every day a feed delivered, and every alert it raised.

    Both are kept per micro-batch and follow from the batches before, so a batch that is
    replayed after a stop writes the same again: no alert is lost or raised twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.deliveries = BatchLog(spark, f"{path}/deliveries", DELIVERIES)
        self.raised = BatchLog(spark, f"{path}/alerts", ALERTS)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Remember the deliveries of a micro-batch and raise the alerts that follow from it."""
        known = self.deliveries.read(before=batch_id)
        self.deliveries.write_batch(batch.distinct().join(known, ["feed", "delivered_on"], "left_anti").coalesce(1), batch_id)
        overdue = missed_deliveries(self.deliveries.read(before=batch_id + 1)).select("feed", "missed_from")
        fresh = overdue.join(self.raised.read(before=batch_id), ["feed", "missed_from"], "left_anti")
        self.raised.write_batch(fresh.coalesce(1), batch_id)

    def alerts(self) -> DataFrame:
        """Every alert with its present state; ``resumed_on`` is null while the feed is silent."""
        return missed_deliveries(self.deliveries.read())


def read_delivery_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Stream of (feed, delivered_on) from Parquet files dropped into ``landing``/<feed>.

    Only the dating column is read.  All files present go into one micro-batch, so that a
    backlog of one feed does not make the others look late.
    """
    feeds = [delivery_dates(spark.readStream.schema(RAW_SCHEMAS[feed]).option("recursiveFileLookup", "true")
                            .parquet(f"{landing}/{feed}"), feed) for feed in FEEDS]
    return reduce(DataFrame.unionByName, feeds)


def run_delivery_watch(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start (or resume) the watch; with ``available_now`` it ends once it has caught up."""
    watch = DeliveryWatch(stream.sparkSession, path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(watch.take)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
