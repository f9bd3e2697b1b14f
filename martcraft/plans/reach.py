"""Distinct customers of any period, from small summaries stored per day.

A day's summary is a HyperLogLog sketch of its buyers.  Sketches of several days merge into
the sketch of their union, so a customer who buys on many days counts once, and no
question about a period reads the order lines again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.plans.marts import completed_lines
from martcraft.plans.retail import RetailPipeline, workspace

#: Sketches of 2^14 registers miss by 0.8 % usually, and by 5 % practically never.
SKETCH_BITS = 14
USUAL_SPANS = (7, 28, 90)


class DailyBuyers:
    """The stored summaries: one sketch per day, in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        return self.spark.read.schema("buyers binary, order_date date").parquet(self.path)

    def renew(self, order_lines: DataFrame) -> None:
        """Write the summaries of the days in ``order_lines``, which holds all lines of these days.

        Only their folders are replaced; summaries of other days stay as they are.
        """
        sketch = F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("buyers")
        completed_lines(order_lines).groupBy("order_date").agg(sketch).repartition("order_date") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(self.path)

    def customers(self, periods: DataFrame) -> DataFrame:
        """(first_day, last_day, customers) for each distinct row of ``periods`` (first_day, last_day)."""
        asked = periods.select("first_day", "last_day").distinct()
        # One row per period and day; each day's summary travels to the periods that hold it.
        days = asked.where(F.col("first_day") <= F.col("last_day")).select(
            "first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("order_date"))
        merged = days.join(self.read(), "order_date").groupBy("first_day", "last_day") \
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers")) \
            .select(F.col("first_day").alias("f"), F.col("last_day").alias("l"), "customers")
        return asked.join(merged, F.col("first_day").eqNullSafe(F.col("f")) & F.col("last_day").eqNullSafe(F.col("l")), "left") \
            .select("first_day", "last_day", F.coalesce("customers", F.lit(0).cast("long")).alias("customers"))

    def usual_periods(self, spans: Sequence[int] = USUAL_SPANS) -> DataFrame:
        """The periods of ``spans`` days that end on each day with a summary."""
        length = F.explode(F.array(*[F.lit(s) for s in spans])).alias("days")
        return self.read().select(F.col("order_date").alias("last_day"), length) \
            .select(F.date_sub("last_day", F.col("days") - 1).alias("first_day"), "last_day")


def distinct_customers_any_period(spark: SparkSession, folder: str, periods: DataFrame | None = None) -> DataFrame:
    """Distinct buyers per period; by default the 7, 28 and 90 days up to each day with sales.

    Builds the summaries from all lines of ``folder``.
    """
    store = DailyBuyers(spark, workspace(spark, folder, "daily_buyers"))
    store.renew(RetailPipeline.from_folder(spark, folder).revenue_lines)
    return store.customers(store.usual_periods() if periods is None else periods)
