"""Exact top-k search by inner product, in three phases with a uniform threshold.

A vector's score is the sum of partial scores over a few segments of its components.

1. Every task lists, per query and segment, its rows with the highest partial scores, and
   adds up the totals of these few.  The k-th best total of a query is a safe cutoff.
2. The cutoff is sent to all tasks.  A row that reaches it must reach at least an equal
   part of it in some segment; partial scores alone tell which rows go on.
3. Totals are added up for those rows only, and each task returns its best k of them.

Queries are taken in blocks of bounded size, each compared with all rows where they lie;
what a task returns is bounded by k rows per query, however many rows tie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.session import stored

SEGMENTS = 4
QUERY_BLOCK = 2048
FOUND = "query_id long, vec_id long, score long"


def whole_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, parts): components times ``scale``, rounded down.

    Vectors that are null, or hold a null or non-finite component, are left out,
    and so are rows without a vec_id, which no result could name.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("parts"))


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``width`` components, and their positions in the column."""
    lengths = np.diff(column.offsets.to_numpy())
    places = np.flatnonzero(lengths == width)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat[np.repeat(lengths == width, lengths)].reshape(places.size, width), places


def _products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products per segment: segments x queries x rows."""
    reach = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(rows.shape[1], 1)
    kind = np.float64 if reach < 2 ** 53 else np.int64  # exact either way; floats multiply faster
    return np.stack([q.astype(kind) @ r.astype(kind).T for r, q in zip(
        np.array_split(rows, SEGMENTS, axis=1), np.array_split(queries, SEGMENTS, axis=1), strict=True)])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if scores.size > k:
        limit = np.partition(scores, scores.size - k)[scores.size - k]
        places = np.flatnonzero(scores >= limit)
    else:
        places = np.arange(scores.size)
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _candidates(partial: np.ndarray, k: int, cutoff: float | None) -> np.ndarray:
    """Rows whose totals are worth adding up, by their partial scores (segments x rows).

    Without a cutoff these are the k + 1 best of each segment (the query itself may be among
    them), with one all rows that could reach it.
    """
    if cutoff is None:
        reach = min(k, partial.shape[1] - 1)
        return np.unique(np.argpartition(-partial, reach, axis=1)[:, :k + 1])
    return np.flatnonzero(partial.max(axis=0) >= cutoff / SEGMENTS)


def _scan(rows: DataFrame, queries: dict[int, tuple], k: int, cutoffs: dict[int, float] | None) -> DataFrame:
    """Best rows per query and task: of the local lists, or of all that reach the cutoff."""
    sent = rows.sparkSession.sparkContext.broadcast((queries, cutoffs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, limits = sent.value
        held: dict[int, tuple] = {}
        for batch in batches:
            all_ids = batch.column(0).to_numpy()
            for width, (query_ids, query_rows) in blocks.items():
                matrix, places = _matrix(batch.column(1), width)
                ids = all_ids[places]
                for part in range(0, query_ids.size if ids.size else 0, 128):
                    partial = _products(matrix, query_rows[part:part + 128])
                    for q, query in enumerate(query_ids[part:part + 128].tolist()):
                        cutoff = None if limits is None else limits.get(query, -math.inf)
                        chosen = _candidates(partial[:, q], k, cutoff)
                        chosen = chosen[ids[chosen] != query]
                        total = partial[:, q, chosen].sum(axis=0).astype(np.int64)
                        if cutoff is not None:
                            chosen, total = chosen[total >= cutoff], total[total >= cutoff]
                        old = held.get(query, (np.empty(0, np.int64), np.empty(0, np.int64)))
                        pool = np.r_[old[0], ids[chosen]], np.r_[old[1], total]
                        best = _best(*pool, k)
                        held[query] = pool[0][best], pool[1][best]
        if held:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(list(held), [v[0].size for v in held.values()]).astype(np.int64)),
                 pa.array(np.concatenate([v[0] for v in held.values()])),
                 pa.array(np.concatenate([v[1] for v in held.values()]))], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best other rows.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    Only vectors of equal length are compared.  A query with fewer candidates gets them all.
    Of query rows that share a vec_id the smallest vector asks; as candidates all rows count.
    """
    rows = stored(whole_components(vectors))
    queries = stored(rows.where(is_query).groupBy("vec_id").agg(F.min("parts").alias("parts")))
    blocks = math.ceil(queries.count() / QUERY_BLOCK)
    results = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        by_width: dict[int, list] = {}
        for row in own:
            by_width.setdefault(len(row.parts), []).append(row)
        sent = {w: (np.array([r.vec_id for r in same]), np.array([r.parts for r in same], np.int64).reshape(len(same), w))
                for w, same in by_width.items()}
        lists = _ranked(_scan(rows, sent, k, None), k).where(F.col("rank") == k)
        cutoffs = {r.query_id: r.score for r in lists.select("query_id", "score").collect()}
        results.append(stored(_ranked(_scan(rows, sent, k, cutoffs), k)))
    if not results:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every 50th vector of the ``embeddings`` table in ``folder``."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
