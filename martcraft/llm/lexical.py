"""Exact ranked lexical search with ball trees over sparse documents.

A document is a vector of term weights, damped by how often a term occurs and by the
document's length; an item's score for it is their inner product.  Each task arranges its
documents in trees whose nodes are balls: a centroid and a radius.  No document in a ball
can score above the item's product with the centroid plus its length times the radius, so
the search opens the most promising ball first and stops when none can reach the k-th best
score so far.  The bounds are rounded up; documents in the leaves are scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.llm.rows import NO_ID, known_id
from martcraft.session import stored

#: ASCII letters in lower case, digits and everything beyond ASCII make terms; the rest divides them.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
LENGTH_SHARE = 25
#: Items searched in one pass over the documents: at most so many, and about so much text.
ITEMS_AT_ONCE, ITEM_BYTES_AT_ONCE = 512, 1 << 18
TREE_DOCUMENTS, LEAF_DOCUMENTS = 4096, 64
#: Rounding errors of the bounds stay far below this share of the values they come from.
ROUNDING = 1e-9
COUNTED = "doc_id long, length long, terms array<int>, times array<long>"
FOUND = "item_id long, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


@dataclass
class Rows:
    """Sparse rows, one after the other: how many entries each has, their terms and values."""
    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __post_init__(self):
        self.starts = np.cumsum(self.sizes) - self.sizes

    def take(self, rows: np.ndarray) -> Rows:
        sizes = self.sizes[rows]
        places = np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return Rows(sizes, self.terms[places], self.values[places])

    def products(self, vector: np.ndarray) -> np.ndarray:
        """Inner product of each row with ``vector``; no row is empty."""
        return np.add.reduceat(vector[self.terms] * self.values, self.starts)


class BallTree:
    """Nodes in the order they are divided; the rows of a leaf lie next to each other."""

    def __init__(self, rows: Rows, width: int):
        order = np.arange(rows.sizes.size)
        self.spans, self.children = [(0, order.size)], []
        centres, radii = [], []
        for low, high in self.spans:  # grows while it is read
            own = rows.take(order[low:high])
            centre = np.bincount(own.terms, own.values, width) / (high - low)
            squares = Rows(own.sizes, own.terms, own.values.astype(float) ** 2).products(np.ones(width))
            away = squares - 2 * own.products(centre) + centre @ centre
            centres.append(centre)
            radii.append(math.sqrt(max(away.max(), 0) + ROUNDING * (squares.max() + centre @ centre)))
            if high - low <= LEAF_DOCUMENTS:
                self.children.append(None)
                continue
            # The row farthest out and the row farthest from that one pull the others to their side.
            first = self._spread(own, int(away.argmax()), width)
            second = self._spread(own, int((squares - 2 * own.products(first)).argmax()), width)
            half = (high - low) // 2
            nearer = own.products(second - first) + (first @ first - second @ second) / 2
            order[low:high] = order[low:high][np.argpartition(nearer, half)]
            self.children.append((len(self.spans), len(self.spans) + 1))
            self.spans += [(low, low + half), (low + half, high)]
        self.centres, self.radii, self.order = np.array(centres), np.array(radii), order
        self.rows = rows.take(order)

    @staticmethod
    def _spread(rows: Rows, row: int, width: int) -> np.ndarray:
        own = slice(rows.starts[row], rows.starts[row] + rows.sizes[row])
        return np.bincount(rows.terms[own], rows.values[own], width)

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """Per item and node, a score that no document of the node exceeds.

        Only terms that occur in a node count for the item's length there.
        """
        lengths = np.sqrt(items ** 2 @ (self.centres > 0).T)
        return (items @ self.centres.T + lengths * self.radii) * (1 + ROUNDING) + 1

    def scores(self, node: int, item: np.ndarray) -> np.ndarray:
        low, high = self.spans[node]
        starts = self.rows.starts[low:high]
        part = slice(starts[0], starts[-1] + self.rows.sizes[high - 1])
        return np.add.reduceat(item[self.rows.terms[part]] * self.rows.values[part], starts - starts[0])


class Best:
    """The k highest scores above 0 so far, equal ones by the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)
        self.least = 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.r_[self.ids, ids[good]], np.r_[self.scores, scores[good]]
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]
            if order.size == self.k:
                self.least = int(self.scores[-1])

    def search(self, tree: BallTree, ids: np.ndarray, item: np.ndarray, bounds: np.ndarray) -> int:
        """Take in a tree's best documents, best balls first; returns how many leaves were opened."""
        waiting, opened = [(-bounds[0], 0)], 0
        while waiting and -waiting[0][0] >= self.least:
            _, node = heapq.heappop(waiting)
            if tree.children[node] is None:
                low, high = tree.spans[node]
                self.add(ids[low:high], tree.scores(node, item))
                opened += 1
            else:
                for child in tree.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
        return opened


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Number of terms per document, and how often it has each one of ``vocabulary``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = sent.value
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py())
                lengths.append(len(found))
                counts = Counter(filter(places.__contains__, found))
                terms.append([places[t] for t in counts])
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], [c.split()[0] for c in COUNTED.split(", ")])

    return stored(docs.select(known_id().alias("doc_id"), F.col("text").cast("string").cast("binary")).mapInArrow(run, COUNTED))


def _search(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The k best documents of each of a bounded number of items, per task."""
    wanted = [Counter(terms_of((item.text or "").encode())) for item in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    counted = _counted(docs, vocabulary)
    total, length = counted.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * holders + 1)))
    queries = np.zeros((len(items), len(vocabulary)), np.int64)
    for row, terms in zip(queries, wanted, strict=True):
        for term, times in terms.items():
            row[vocabulary[term]] = times * weights[vocabulary[term]]
    sent = docs.sparkSession.sparkContext.broadcast(([item.item_id for item in items], queries))

    def trees(batch: pa.RecordBatch) -> Iterator[tuple[BallTree, np.ndarray]]:
        ids, lengths = (batch.column(c).to_numpy() for c in (0, 1))
        sizes = np.diff(batch.column(2).offsets.to_numpy())
        terms, times = (batch.column(c).flatten().to_numpy() for c in (2, 3))
        damping = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * total) // length
        rows = Rows(sizes, terms, 1_000_000_000 * times // (1000 * times + 12 * np.repeat(damping, sizes)))
        places = np.flatnonzero(sizes)
        for start in range(0, places.size, TREE_DOCUMENTS):
            part = places[start:start + TREE_DOCUMENTS]
            tree = BallTree(rows.take(part), len(vocabulary))
            yield tree, ids[part][tree.order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, whole = sent.value
        best, near = [Best(k) for _ in item_ids], whole.astype(float)
        for batch in batches:
            for tree, ids in trees(batch):
                for one, item, bounds in zip(best, whole, tree.bounds(near), strict=True):
                    one.search(tree, ids, item, bounds)
        rows = [(item, doc, score) for item, one in zip(item_ids, best, strict=True)
                for doc, score in zip(one.ids.tolist(), one.scores.tolist(), strict=True)]
        yield pa.RecordBatch.from_pylist([dict(zip(("item_id", "doc_id", "score"), r, strict=True)) for r in rows],
                                         pa.schema([(c, pa.int64()) for c in ("item_id", "doc_id", "score")]))

    return counted.where("length > 0").mapInArrow(run, FOUND)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest scores above 0 per item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Equal scores go by ascending
    doc_id, rows without one last.  Of items with the same item_id (or none) the smallest text asks.
    Missing and empty texts have no terms and match nothing.  Items go out in blocks of
    bounded size, each compared with all documents.
    """
    asked = stored(items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min(F.col("text").cast("string")).alias("text")))
    count, size = asked.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(math.ceil(count / ITEMS_AT_ONCE), math.ceil(size / ITEM_BYTES_AT_ONCE))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks if count else 0):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if own:
            found = found.union(stored(_search(docs, own, k)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest in wording to each item of the ``benchmark`` table in ``folder``."""
    return ranked_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
