"""Counting which items occur together in a basket.

Pairs are made inside a basket and added up on the map side before they travel.  The
items of a very large basket are cut into groups, and each two groups are paired up in a
row of their own; these rows are dealt to all tasks, so none has to pair up a whole basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items of a basket that are paired up in one go.
GROUP_ITEMS = 256


def _pairs(left: Column, right: Column, same: Column) -> Column:
    """(smaller, larger) for each item of ``left`` with each of ``right``; once if both are the same."""
    return F.flatten(F.transform(left, lambda a: F.transform(
        F.filter(right, lambda b: ~same | (a < b)),
        lambda b: F.struct(F.least(a, b).alias("item_a"), F.greatest(a, b).alias("item_b")))))


def count_pairs(items: DataFrame, basket: str, item: str, group_items: int = GROUP_ITEMS) -> DataFrame:
    """(item_a, item_b, together): in how many baskets two different items occur together.

    ``items`` has each item of a basket once; item_a is the smaller of the two.
    """
    rows = items.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
    sizes = rows.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / group_items).alias("groups"))
    large = sizes.where(F.col("groups") > 1)

    held = rows.join(large, "basket", "left_anti").groupBy("basket").agg(F.collect_list("item").alias("held"))
    within = held.where(F.size("held") > 1).select(
        F.explode(_pairs(F.col("held"), F.col("held"), F.lit(True))).alias("pair"))

    own, last = F.pmod(F.xxhash64("item"), F.col("groups")), F.col("groups") - 1
    dealt = rows.join(large, "basket").select("basket", "item", own.alias("own"),
                                              F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
    halves = dealt.select("basket", "item", "own", F.least("own", "other").alias("low"),
                          F.greatest("own", "other").alias("high")) \
        .repartition("basket", "low", "high").groupBy("basket", "low", "high").agg(
            F.collect_list(F.when(F.col("own") == F.col("low"), F.col("item"))).alias("left"),
            F.collect_list(F.when(F.col("own") == F.col("high"), F.col("item"))).alias("right"))
    across = halves.select(F.explode(_pairs(F.col("left"), F.col("right"), F.col("low") == F.col("high"))).alias("pair"))
    return within.union(across).groupBy("pair").agg(F.count(F.lit(1)).alias("together")) \
        .select("pair.item_a", "pair.item_b", "together")
