"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target size in words.  A document's expected number of copies is
its source's target over its source's size; whole copies are taken as they are and the
fractional rest is rounded in pairs: one of two documents hands words of its fraction
to the other until either becomes integral, at random but so that each document's
expected words stay as they were.  The sum over the source never changes.

The pairing runs as a reduction tree.  Each bucket of a source leaves at most one
fractional document; these leftovers are paired again, bucket by bucket, until one per
source remains.  That last document is taken in part: it closes the gap to the target.
Random choices derive from document ids, so that reruns agree.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.llm.rows import known_id, numbered, with_missing_ids
from martcraft.session import stored

WEIGHTS = (3.0, 1.0, 2.0)
TREE_WIDTH = 64
#: Fractions of documents are kept as whole numbers of this part of a word, so that sums stay exact.
UNITS = 1 << 20


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts none."""
    return F.coalesce(F.size(F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")), F.lit(0))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = 1.5,
                   most_copies: float = 2.0) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    The budget, a multiple of all sizes, is shared by weight, the weights repeating over
    the sources in code point order, null last.  No target exceeds ``most_copies`` times
    its source's size; what that cuts off goes to the others by weight.
    """
    order = F.col("source").asc_nulls_last()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("place", F.row_number().over(Window.orderBy(order)) - 1) \
        .withColumn("weight", F.get(cycle, F.col("place") % len(weights))) \
        .withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
    # Sources reach their caps in the order of cap per weight.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (weighted.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                              F.struct(F.col("cap") / F.col("weight"), "place", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target")))


def _chance(a: int, b: int, seed: int) -> float:
    return xxhash.xxh64_intdigest(f"{a}:{b}", seed) / 2.0 ** 64


def round_pairs(ids: list[int], sizes: list[int], parts: list[int], seed: int) -> list[int]:
    """Dependent rounding of ``parts``, each between 0 and its document's size.

    All values but at most one become 0 or the full size; their sum stays the same.
    """
    parts = list(parts)
    last = None
    for i, size in enumerate(sizes):
        if not 0 < parts[i] < size:
            continue
        if last is None:
            last = i
            continue
        gain = min(sizes[last] - parts[last], parts[i])
        loss = min(parts[last], size - parts[i])
        moved = gain if _chance(ids[last], ids[i], seed) * (gain + loss) < loss else -loss
        parts[last] += moved
        parts[i] -= moved
        last = next((k for k in (last, i) if 0 < parts[k] < sizes[k]), None)
    return parts


def mix(docs: DataFrame, weights: tuple = WEIGHTS, budget: float = 1.5, most_copies: float = 2.0,
        seed: int = 0, bucket_rows: int = 4096, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document, and the ``carried`` columns.

    ``docs`` has doc_id, source and text.  taken counts words with repeats: a multiple of
    size for all documents but one per source.  Null and blank texts have size 0 and
    nothing is taken of them; documents without a source form a source of their own.  Rows
    may share a doc_id or lack one; each is rounded by itself.
    """
    sized = stored(docs.select(known_id().alias("doc_id"), *carried, F.col("source").cast("string"),
                               word_count(F.col("text")).cast("long").alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, budget, most_copies)
    targets = stored(targets.withColumn("source_key", F.xxhash64(F.col("source").isNull(), "source")))
    rows = sized.join(targets.select(F.col("source").alias("s"), "source_key", "source_size", "target"),
                      F.col("source").eqNullSafe(F.col("s"))).drop("s", "source")
    buckets = max(1, math.ceil(sized.count() / bucket_rows))

    share = F.col("target") / F.col("source_size")
    whole = F.coalesce(F.floor(share), F.lit(0)).cast("long")
    rows = rows.select(
        "doc_id", *carried, "source_key", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"), "size",
        "source_size", "target", whole.alias("copies"),
        F.coalesce(F.round((share - whole) * F.col("size") * UNITS), F.lit(0)).cast("long").alias("part"))

    def pair(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "size", *carried], kind="stable")
        return group.assign(part=round_pairs(group["doc_id"].tolist(), (group["size"] * UNITS).tolist(),
                                             group["part"].tolist(), seed))

    unsettled = (F.col("part") > 0) & (F.col("part") < F.col("size") * UNITS)
    level = stored(rows.groupBy("source_key", "bucket").applyInPandas(pair, rows.schema))
    settled = []
    while buckets > 1:
        settled.append(level.where(~unsettled))
        buckets = math.ceil(buckets / TREE_WIDTH)
        merged = level.where(unsettled).withColumn("bucket", F.floor(F.col("bucket") / TREE_WIDTH))
        level = stored(merged.groupBy("source_key", "bucket").applyInPandas(pair, rows.schema))
    taken = F.col("copies") * F.col("size") + F.round(F.col("part") / UNITS).cast("long")
    return with_missing_ids(reduce(DataFrame.union, settled, level).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), *carried))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word; the whole text if it has no more."""
    pieces = F.split(text, "(?<=[^ \\t-\\r])(?=[ \\t-\\r])")
    return F.array_join(F.slice(pieces, 1, F.greatest(count, F.lit(0)).cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: ``docs`` with each document once per copy taken.

    The one document per source that is taken in part is cut after its last taken word.
    """
    rows = numbered(docs)
    taken = mix(rows.select("row_id", "row.doc_id", "row.source", "row.text"), carried=("row_id",), **options) \
        .where("taken > 0").select("row_id", "size", "taken")
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    rest = F.col("taken") % F.col("size")
    parts = F.concat(F.array_repeat(F.lit(0).cast("long"), whole),
                     F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>")))
    copies = rows.join(taken, "row_id").select("row", F.explode(parts).alias("words"))
    text = F.when(F.col("words") == 0, F.col("row.text")).otherwise(first_words(F.col("row.text"), F.col("words")))
    return copies.select(*[text.alias(c) if c == "text" else F.col(f"row.{c}") for c in docs.columns])


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every row of the ``documents`` table in ``folder``."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
