"""Type-2 history of catalog prices from the dated catalog extracts.

A version opens when the price changes, not when the catalog is written anew: extracts
list every product each month, mostly at the price it had before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.functions.parsing import strip_money_symbols
from martcraft.plans.retail import workspace
from martcraft.session import stored
from martcraft.sources.raw import read_raw_catalog_extracts
from martcraft.sources.tables import VersionedTable

#: Wide enough for any listed price; only equality matters here.
LISTED_PRICE = "decimal(38,10)"


def listed_prices(raw_catalog: DataFrame) -> DataFrame:
    """(product_id, valid_from, price): the highest readable price per product and extract."""
    price = F.trim(strip_money_symbols("unit_price_raw")).try_cast(LISTED_PRICE)
    return raw_catalog.select("product_id", F.col("extract_date").alias("valid_from"), price.alias("price")) \
        .where(F.col("price").isNotNull() & F.col("valid_from").isNotNull()) \
        .groupBy("product_id", "valid_from").agg(F.max("price").alias("price"))


def price_versions(prices: DataFrame) -> DataFrame:
    """Versions (product_id, price, valid_from, valid_to) from prices seen at some days.

    A product that is not listed for a while keeps its price; one that returns to an old
    price gets a new version.
    """
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    changed = prices.withColumn("before", F.lag("price").over(in_order)) \
        .where(F.col("before").isNull() | (F.col("before") != F.col("price")))
    return changed.withColumn("valid_to", F.lead("valid_from").over(in_order)) \
        .select("product_id", "price", "valid_from", "valid_to")


class PriceHistoryStore:
    """The stored price history; each change is a new version of the table."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def read(self) -> DataFrame | None:
        """The published columns of the current history, or None before the first build."""
        history = self.table.read()
        return None if history is None else _published(history)

    def rebuild(self, raw_catalog: DataFrame) -> DataFrame:
        """Build the history from all extracts; an unchanged one is not stored again."""
        return self._publish(price_versions(listed_prices(raw_catalog)))

    def fold(self, new_extracts: DataFrame) -> DataFrame:
        """Add extracts that are newer than those folded before.

        Reads the stored versions and the new extracts only.  An older extract that comes
        late needs :meth:`rebuild`, as the history no longer tells when a price was confirmed.
        """
        history = self.table.read()
        if history is None:
            return self.rebuild(new_extracts)
        seen = history.select("product_id", "valid_from", "price")
        return self._publish(price_versions(seen.union(listed_prices(new_extracts)).distinct()))

    def _publish(self, versions: DataFrame) -> DataFrame:
        versions, current = stored(versions), self.table.read()
        if current is None or _digest(versions) != _digest(current):
            current = self.table.publish(versions)
        return _published(current)


def _digest(rows: DataFrame) -> tuple:
    return tuple(rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rows.columns))).first())


def _published(versions: DataFrame) -> DataFrame:
    return versions.select("product_id", F.col("price").cast("double").alias("unit_price_usd"), "valid_from", "valid_to")


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price versions of every product in the dated catalog extracts of ``folder``, stored."""
    store = PriceHistoryStore(spark, workspace(spark, folder, "price_history"))
    return store.rebuild(read_raw_catalog_extracts(spark, folder))
