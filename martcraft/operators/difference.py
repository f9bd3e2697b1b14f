"""Differences between two stored builds of a table, found through digests.

Rows are dealt to parts by a hash of their key, and the builds are compared part by part
through one digest each.  Only parts whose digests differ are joined row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "part"


def in_parts(build: DataFrame, key: str, parts: int) -> DataFrame:
    """``build`` with the part of each row, to be stored partitioned by it."""
    return build.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))


def _row_hash(columns: Sequence[str]) -> Column:
    """A hash of a row in which a missing value differs from any other, and 0.0 equals -0.0."""
    return F.xxhash64(*[c for name in columns for c in (F.col(name).isNull(), F.col(name))])


def differing_parts(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> list[int]:
    """Parts in which the builds differ; each is read once, and a row per part comes back."""
    def digests(build: DataFrame, sign: int) -> DataFrame:
        row = _row_hash(columns)
        return build.groupBy(PART).agg(
            (F.count(F.lit(1)) * sign).alias("n"), F.bit_xor(row).alias("x"),
            # Sums besides the exclusive or, which two equal rows would cancel out.
            F.sum(F.shiftrightunsigned(row, 24)).alias("s"))

    both = digests(old, 1).union(digests(new, 1)).groupBy(PART).agg(
        F.count(F.lit(1)).alias("sides"), F.countDistinct("n", "x", "s").alias("kinds"))
    return sorted(r[PART] for r in both.where((F.col("sides") < 2) | (F.col("kinds") > 1)).select(PART).collect())


def changed_rows(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, change, changed_columns, old, new) for every key whose rows differ in ``columns``.

    Both builds hold a key once and are stored by :func:`in_parts`.  ``change`` is added,
    removed or changed; ``old`` and ``new`` are the rows themselves, null where missing.
    """
    parts = differing_parts(old, new, columns)
    sides = [build.where(F.col(PART).isin(parts)).select(F.col(key).alias(f"{name}_key"), F.struct(*columns).alias(name))
             for name, build in (("old", old), ("new", new))]
    joined = sides[0].join(sides[1], F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    names = F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return joined.select(F.coalesce("old_key", "new_key").alias(key), change.alias("change"), F.array_compact(names).alias("names"),
                         "old", "new") \
        .where((F.col("change") != "changed") | (F.size("names") > 0)) \
        .select(key, "change", F.when(F.col("change") == "changed", F.array_join("names", ",")).alias("changed_columns"), "old", "new")
