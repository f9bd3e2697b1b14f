"""Connected components of a graph held as a table of links.

Links are rewired until each component is a star around its smallest id:
every round alternates a large-star step (each node hands its larger neighbours
to its smallest one) and a small-star step (each node and its smaller neighbours
go to the smallest of them).  The minimum per node is a mergeable aggregate, so
a node with very many links is combined on the map side, and the join back is a
plain shuffle join that adaptive execution may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.session import stored


def _rewire(links: DataFrame, larger: bool) -> DataFrame:
    """One step over rows (a, b) with b < a; returns such rows again."""
    sides = links
    if larger:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("lowest"))
    kept = sides.where("b > a") if larger else sides
    moved = kept.join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
    if not larger:
        moved = moved.union(lowest.select("a", F.col("lowest").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (a, component) for every id that is not its component's smallest.

    ``links`` has two columns of one type with an order (numbers or text), named a and b,
    in any direction; links of an id with itself, repeated links and links with a null side
    change nothing.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    digest = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == digest or not now[0]:
            return links.select("a", F.col("b").alias("component"))
        digest = now
        links = stored(_rewire(stored(_rewire(links, True)), False))
