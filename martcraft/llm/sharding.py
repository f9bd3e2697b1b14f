"""Sharding a corpus by vector bin packing.

A group of equal texts is one item with three sizes: bytes, tokens and rows.  Items are
placed one after the other, largest first, each into the shard where the dot product of
its sizes with the shard's residual capacity is highest, so that all three fill evenly.

Groups that are large against a shard are few by that very bound; they are placed first
and together, and one that alone exceeds a fair part of a shard is divided, since no
placement of the whole could balance.  All other groups are dealt over buckets which
pack in parallel, each into its share of what the large groups left free.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.session import stored

#: Weight of bytes, tokens and rows in the dot product; bytes must come out near equal.
IMPORTANCE = np.array([1.0, 0.05, 0.05])
LARGE_PARTS = 64


def place(sizes: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Shard of each item, in the given order; ``residual`` (shards x sizes) shrinks in place.

    The scale of a size is its total over the items, so that bytes and rows compare.
    """
    scaled = sizes / np.maximum(sizes.sum(axis=0), 1)
    free = residual / np.maximum(sizes.sum(axis=0), 1)
    chosen = np.empty(len(sizes), np.int32)
    for i, item in enumerate(scaled):
        chosen[i] = best = int(np.argmax(free @ (item * IMPORTANCE)))
        free[best] -= item
        residual[best] -= sizes[i]
    return chosen


def shard(docs: DataFrame, shards: int = 8, bucket_groups: int = 20_000) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every document.

    ``docs`` has doc_id and text.  The law is ``bytes``: shards come out near equal in
    size, a document's size being its UTF-8 bytes plus one (null: one).  Equal texts share
    a shard unless they exceed a 64th of one.  Slots number a shard's rows from 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.array_size(F.split(text, "[ \\t-\\r]+")).cast("long").alias("tokens"),
        F.md5(text.cast("binary")).alias("content")))
    totals = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    everything = np.array([float(v or 0) for v in totals])
    limit = everything[0] / (shards * LARGE_PARTS)
    whole = rows.groupBy("content").agg(F.sum("size").alias("all_bytes"))
    divided = whole.where(F.col("all_bytes") > limit) \
        .select("content", F.ceil(F.col("all_bytes") / F.lit(max(limit, 1.0))).alias("parts"))
    # At most shards * 64 groups exceed the limit, whatever the size of the corpus.
    rows = rows.join(F.broadcast(divided), "content", "left").withColumn(
        "part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("doc_id"), "parts")).otherwise(-1)).drop("parts")
    groups = stored(rows.groupBy("content", "part").agg(
        F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")))

    residual = np.tile(everything / shards, (shards, 1))
    large = groups.where("part >= 0").orderBy(F.desc("size"), "content", "part").toPandas()
    large["shard"] = place(large[["size", "tokens", "rows"]].to_numpy(float), residual)
    buckets = max(1, math.ceil(groups.count() / bucket_groups))
    columns = "content string, part long, shard int"

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "content"], ascending=[False, True], kind="stable")
        sizes = group[["size", "tokens", "rows"]].to_numpy(float)
        free = np.maximum(residual, 0)
        own = free / np.maximum(free.sum(axis=0), 1) * sizes.sum(axis=0)
        return group.assign(shard=place(sizes, own))[["content", "part", "shard"]]

    placed = groups.where("part < 0").groupBy(F.pmod(F.xxhash64("content"), F.lit(buckets))) \
        .applyInPandas(pack, columns)
    known = rows.sparkSession.createDataFrame(
        [(r.content, int(r.part), int(r.shard)) for r in large.itertuples()], columns)
    return _with_slots(rows.join(placed.union(known), ["content", "part"]), bucket_groups)


def _with_slots(rows: DataFrame, bucket_rows: int) -> DataFrame:
    """Number each shard's rows from 0 without gathering a shard in one task."""
    rows = stored(rows.select("doc_id", "size", "text_crc32", "shard"))
    buckets = max(1, math.ceil(rows.count() / bucket_rows))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n")) \
        .select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return rows.join(offsets, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + inside - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every row of the ``documents`` table in ``folder``."""
    return shard(spark.read.parquet(f"{folder}/documents.parquet"))
