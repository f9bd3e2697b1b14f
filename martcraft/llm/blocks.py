"""Blocks of texts, and questions about which of their keys repeat across the corpus.

Searching a corpus for repeated passages makes a key for nearly every position.  To keep
that affordable, texts are held in blocks of a megabyte; a block computes its keys as
arrays and asks about each distinct one once.  The questions travel as packed arrays, dealt
by key range to buckets; a bucket sees all blocks that hold a key and answers each.  A
passage found in a third of all documents costs one key per block, not one per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcraft.llm.rows import known_id
from martcraft.session import stored

BLOCK_BYTES = 1 << 20
#: Text per bucket; the number of buckets follows the size of the corpus.
BUCKET_BYTES = 16 << 20
#: Multiplier of the rolling hashes and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


class Block:
    """Texts of one block: ids, the bytes of all texts one after the other, and their bounds."""

    def __init__(self, number: int, ids: np.ndarray, sizes: np.ndarray, packed: bytes):
        self.number, self.ids = number, ids
        self.bounds = np.r_[0, np.cumsum(sizes)]
        self.data = np.frombuffer(zstandard.decompress(packed) if packed else b"", np.uint8)


def text_blocks(docs: DataFrame) -> DataFrame:
    """Store ``docs`` (doc_id, text) as rows (block, ids, sizes, packed).

    Null texts are empty, missing ids stand as NO_ID.
    """
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]

    def row(number: int, ids: list, texts: list) -> pa.RecordBatch:
        data = zstandard.compress(b"".join(texts), 3)
        values = [[number], [ids], [[len(t) for t in texts]], [data]]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)],
                                          ["block", "ids", "sizes", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc)
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield row(number, ids, texts)
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield row(number, ids, texts)

    return stored(docs.select(known_id().alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
                  .mapInArrow(run, "block long, ids array<long>, sizes array<long>, packed binary"))


def bucket_count(blocks: DataFrame) -> int:
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0]
    return max(1, math.ceil((total or 0) / BUCKET_BYTES))


def for_each_block(blocks: DataFrame, work: Callable[[Block, list[bytes]], Iterator[pa.RecordBatch]],
                   schema: str) -> DataFrame:
    """Run ``work`` on every block with the answers it has been given so far."""
    answers = [c for c in blocks.columns if c.startswith("answer")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                number, ids, sizes, packed = (batch.column(c)[i] for c in range(4))
                block = Block(number.as_py(), ids.values.to_numpy(), sizes.values.to_numpy(), packed.as_py())
                yield from work(block, [join_parts(batch.column(4 + k)[i].as_py()) for k in range(len(answers))])

    return blocks.select("block", "ids", "sizes", "packed", *answers).mapInArrow(run, schema)


def join_parts(parts: list[dict] | None) -> bytes:
    return b"".join(p["reply"] for p in sorted(parts or [], key=lambda p: p["bucket"]))


QUESTION = "bucket long, block long, keys binary, more binary"


def questions(block: int, buckets: int, keys: np.ndarray, more: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Deal sorted ``keys``, each with a record in ``more``, to buckets by range."""
    cuts = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(buckets)], np.uint64))
    rows = [(b, s, e) for b, (s, e) in enumerate(zip(cuts, [*cuts[1:], keys.size], strict=True)) if e > s]
    yield pa.RecordBatch.from_arrays([
        pa.array([b for b, _, _ in rows], pa.int64()), pa.array([block] * len(rows), pa.int64()),
        pa.array([keys[s:e].tobytes() for _, s, e in rows], pa.binary()),
        pa.array([zstandard.compress(more[s:e].tobytes(), 1) for _, s, e in rows], pa.binary())],
        ["bucket", "block", "keys", "more"])


def answered(blocks: DataFrame, asked: DataFrame, kind: np.dtype,
             answer: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``blocks`` with one more column of answers, one per key in the order of the keys.

    ``answer`` gets all keys of a bucket and their records, of type ``kind``.  Only the
    answers are stored; the texts are not written again.
    """
    def reply(bucket: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(bucket["keys"]), np.uint64)
        more = np.frombuffer(b"".join(map(zstandard.decompress, bucket["more"])), kind)
        replies = answer(keys, more)
        ends = np.cumsum([len(k) // 8 for k in bucket["keys"]])
        return pd.DataFrame({"block": bucket["block"], "bucket": bucket["bucket"],
                             "reply": [r.tobytes() for r in np.split(replies, ends[:-1])]})

    name = f"answer{sum(c.startswith('answer') for c in blocks.columns)}"
    replies = stored(asked.groupBy("bucket").applyInPandas(reply, "block long, bucket long, reply binary"))
    replies = replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "reply")).alias(name))
    return blocks.join(replies, "block", "left")


def powers(count: int, base: int = BASE) -> np.ndarray:
    """base^0 .. base^(count - 1) modulo 2^64."""
    if base not in _powers or _powers[base].size < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Rolling:
    """Hashes of any stretch of a sequence of 64-bit values, in constant time each."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(values.size + 1, np.uint64)
        np.cumsum(values * powers(values.size), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = powers(self.sums.size, pow(BASE, -1, 1 << 64))
        return mixed((self.sums[ends] - self.sums[starts]) * back[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all stretches of ``length`` values."""
        count = max(self.sums.size - length, 0)
        back = powers(self.sums.size, pow(BASE, -1, 1 << 64))
        return mixed((self.sums[length:] - self.sums[:count]) * back[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    count, step = values.size - width + 1, 1
    while 2 * step <= width:
        values = np.minimum(values[:values.size - step], values[step:])
        step *= 2
    return np.minimum(values[:count], values[width - step:width - step + count])


def sliding_first_minimum(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimum of every ``width`` neighbouring values, and how far into them it first stands."""
    count, step, place = values.size - width + 1, 1, np.zeros(values.size, np.uint8)
    while step < width:
        ahead = min(step, width - step)
        less = values[ahead:] < values[:-ahead]
        place = np.where(less, place[ahead:] + ahead, place[:-ahead])
        values = np.minimum(values[ahead:], values[:-ahead])
        step += ahead
    return values[:max(count, 0)], place[:max(count, 0)]


def key_index(keys: np.ndarray) -> np.ndarray:
    """Index of each key among the distinct ones; neighbouring windows often share theirs."""
    if not keys.size:
        return np.empty(0, np.int64)
    runs = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return np.repeat(np.unique(keys[runs], return_inverse=True)[1], np.diff(np.r_[runs, keys.size]))


def repeats(keys: np.ndarray, several: np.ndarray) -> np.ndarray:
    """Whether a key stands in more than one block, or in several places of one."""
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[place] + np.bincount(place, several, counts.size)[place] > 1


def _first_level(sequence, lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Starts of the second level's windows, the smallest hash inside each, and all hashes."""
    reach, starts = lengths[1] - lengths[0] + 1, sequence.within(lengths[1])
    hashes = sequence.windows(lengths[0])
    return starts, sliding_minimum(hashes, reach)[starts] if starts.size else np.empty(0, np.uint64), hashes, reach


def first_keys(sequence, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of the first level, and whether each stands in several places.

    ``sequence`` gives the hashes of all its windows of a length (``windows``) and the starts
    of those within one text (``within``).  The keys are the smallest hashes inside the
    windows of the second length, so that equal windows have equal keys.  They are mixed once
    more, as the smallest hashes would crowd the first buckets.
    """
    starts, keys, hashes, reach = _first_level(sequence, lengths)
    if not starts.size:
        return keys, np.empty(0, bool)
    lowest = np.zeros(hashes.size + reach - 1, np.uint64)
    lowest[starts + reach - 1] = keys
    chosen = ~sliding_minimum(~lowest, reach) == hashes  # the smallest of some window around it
    distinct, counts = np.unique(mixed(hashes[chosen]), return_counts=True)
    return distinct, counts > 1


def surviving(sequence, lengths: list[int], answers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the next level's windows that may repeat by the answers so far, and their hashes."""
    starts, keys, _, _ = _first_level(sequence, lengths)
    keys = mixed(keys)
    for level, answer in enumerate(answers, start=1):
        starts, length = starts[np.frombuffer(answer, bool)[key_index(keys)]], lengths[level]
        if level > 1:  # both ends of the longer window must have survived
            kept = np.zeros(starts.max(initial=0) + length + 1, bool)
            kept[starts] = True
            starts = np.intersect1d(starts[kept[starts + length - lengths[level - 1]]], sequence.within(length))
        keys = sequence.windows(length)[starts] if starts.size else np.empty(0, np.uint64)
    return starts, keys
