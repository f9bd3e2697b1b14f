"""Similar names: all pairs within a few edits, without comparing all names.

Two names are at most two edits apart only if deleting up to two characters of each can
make them equal.  Names are joined on what such deletions leave, so a name meets its
neighbours and hardly any other, however many names there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def _shortened(name: Column) -> Column:
    """Hashes of a name with none, one or two of its characters deleted."""
    def without(text: Column, place: Column) -> Column:  # beyond the end nothing is deleted
        return F.overlay(text, F.lit(""), place, F.lit(1))

    once = F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda i: F.struct(without(name, i).alias("left"), i.alias("i")))
    return F.array_distinct(F.flatten(F.transform(once, lambda o: F.transform(
        F.sequence(o["i"], F.length(o["left"]) + 1), lambda j: F.xxhash64(without(o["left"], j))))))


def similar_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """(name, other, edits) for all names of two one-column tables that are MOST_EDITS or fewer apart.

    Edits insert, delete or replace a character (code point).
    A name leaves a hundred hashes or more, which no estimate of the table's size foresees, so neither
    side may be broadcast, and the names are dealt to all tasks first.
    """
    tasks = 4 * names.sparkSession.sparkContext.defaultParallelism
    sides = [df.toDF(c).where(F.col(c).isNotNull()).distinct().repartition(tasks, c).select(c, F.explode(_shortened(F.col(c))).alias("rest"))
             for df, c in ((names, "name"), (others, "other"))]
    return sides[0].join(sides[1].hint("merge"), "rest").select("name", "other").distinct() \
        .withColumn("edits", F.levenshtein("name", "other", MOST_EDITS)).where(F.col("edits") >= 0)
