"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A fingerprint holds, per bit, the majority over the hashes of a text's word
shingles.  Two fingerprints that differ in at most ``max_bits`` places agree in
``BLOCKS - max_bits`` of ``BLOCKS`` bit blocks, so every pair meets under at least
one choice of agreeing blocks.  Fingerprints that share such a masked pattern form
a group; inside it they are sorted by Gray rank, which puts equal leading bits side
by side, and factored into a hierarchy: one node per shared pattern of the next
byte.  Pairs of nodes are compared from the top, their differences accumulate, and
a pair over the limit prunes all fingerprints below it.

Only one row per distinct fingerprint takes part, and a group hands on one link
per fingerprint to its local component instead of all its pairs, so large groups
of copies stay linear in what they emit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.operators.components import connected_components
from martcraft.llm.rows import known_id, numbered
from martcraft.session import stored

HASH_SEED = 42
BLOCKS = 6
BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text: ASCII letters folded to lower case, words split at white space.

    A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e - 1], HASH_SEED)
                          for s, e in zip(starts, ends[size - 1:], strict=False)),
                         np.uint64, len(words) - size + 1)
    ones = np.zeros((8, 256), np.int64)
    slots = np.arange(8, dtype=np.int64) * 256
    for part in range(0, hashes.size, 1 << 16):
        octets = hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.bincount((octets + slots).ravel(), minlength=2048).reshape(8, 256)
    bits = (2 * (ones @ BYTE_BITS) > hashes.size).astype(np.uint8)
    return int(np.packbits(bits, axis=1, bitorder="little").reshape(8).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp) of every document; fp is the fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)],
                              np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, fp long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member index per component of ``size`` nodes linked by pairs (a, b)."""
    label = np.arange(size)
    while a.size:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, hop := label[label]):
            label = hop
        if np.array_equal(label, before):
            break
    return label


def close_pairs(group: np.ndarray, codes: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Index pairs of the same group whose codes differ in at most ``max_bits`` bits.

    ``codes`` are sorted by (group, Gray rank).  Level 0 has a node per group, level
    l a node per distinct pattern of a group's first l bytes.
    """
    count = codes.size
    starts = [np.flatnonzero(np.r_[True, group[1:] != group[:-1]])] if count else []
    patterns = [None]
    fresh = np.r_[True, group[1:] != group[:-1]]
    for level in range(8):
        lead = codes >> np.uint64(56 - 8 * level)
        fresh = fresh | np.r_[True, lead[1:] != lead[:-1]]
        starts.append(np.flatnonzero(fresh))
        patterns.append((lead[starts[-1]] & np.uint64(255)).astype(np.uint8))
    if count:
        children = [np.searchsorted(starts[i + 1], np.r_[starts[i], count]) for i in range(8)]
        roots = np.flatnonzero(np.diff(np.r_[starts[0], count]) > 1)
        work = [(0, roots, roots, np.zeros(roots.size, np.int64))]
    else:
        work = []
    while work:
        level, a, b, apart = work.pop()
        if level == 8:
            yield starts[8][a], starts[8][b]
            continue
        first, last = children[level][:-1], children[level][1:]
        wide, tall = last[a] - first[a], last[b] - first[b]
        total = wide * tall
        if total.sum() > PAIRS_AT_ONCE and a.size > 1:
            half = a.size // 2
            work += [(level, a[:half], b[:half], apart[:half]), (level, a[half:], b[half:], apart[half:])]
            continue
        pair = np.repeat(np.arange(a.size), total)
        place = np.arange(pair.size) - np.repeat(np.cumsum(total) - total, total)
        left, right = first[a][pair] + place // tall[pair], first[b][pair] + place % tall[pair]
        bits = apart[pair] + np.bitwise_count(patterns[level + 1][left] ^ patterns[level + 1][right])
        keep = (bits <= max_bits) & (left <= right)
        if level == 7:
            keep &= left < right
        if keep.any():
            work.append((level + 1, left[keep], right[keep], bits[keep]))


def _group_links(group: np.ndarray, codes: np.ndarray, docs: np.ndarray, max_bits: int) -> pa.RecordBatch:
    order = np.lexsort((gray_rank(codes), group))
    group, codes, docs = group[order], codes[order], docs[order]
    label = np.arange(codes.size)
    for a, b in close_pairs(group, codes, max_bits):
        keep = label[a] != label[b]  # already joined by an earlier pair
        if keep.any():
            merged = local_components(codes.size, label[a[keep]], label[b[keep]])
            label = merged[label]
    linked = label != np.arange(codes.size)
    return pa.RecordBatch.from_arrays([pa.array(docs[linked]), pa.array(docs[label[linked]])], ["a", "b"])


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one row (fp, doc_id) per distinct fingerprint.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must lie between 0 and {BLOCKS - 1}")
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(BLOCKS), BLOCKS - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    dealt = prints.select(F.explode(keys).alias("shared"), "fp", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.r_[r, c.to_numpy()] for r, c in zip(rest, batch.columns, strict=True)]
            cut = int(np.searchsorted(rows[0], rows[0][-1])) if rows[0].size else 0
            rest = [c[cut:] for c in rows]
            yield from links(*[c[:cut] for c in rows])
        yield from links(*rest)

    def links(shared: np.ndarray, fp: np.ndarray, doc: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.r_[True, shared[1:] != shared[:-1]] if shared.size else np.empty(0, bool)
        several = ~(new & np.r_[new[1:], True]) if shared.size else new
        if several.any():
            yield _group_links(shared[several], fp[several].view(np.uint64), doc[several], max_bits)

    return (dealt.repartition("shared").sortWithinPartitions("shared")
            .mapInArrow(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``docs`` has doc_id and text; other columns are ignored.  A component
    holds all documents reachable over links of at most ``max_bits`` differing bits and
    is named by its smallest doc_id.  Null and empty texts have fingerprint zero and are
    linked like any other; equal texts always share a component; no rows, no result.  Rows
    may share a doc_id or lack one; a component without any has a null name.
    """
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")))
    # In the links fingerprints stand for themselves, as ids may be missing or repeated.
    component = connected_components(fingerprint_links(distinct.select("fp", F.col("fp").alias("doc_id")), max_bits))
    rooted = (distinct.join(component, distinct.fp == component.a, "left")
              .select("fp", "doc_id", F.coalesce("component", "fp").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root") \
        .select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, columns unchanged.

    The row with the smallest doc_id stays; rows without one stay only if no other can.
    """
    rows = numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("row_id").alias("doc_id"), "row.text"), shingle_words, max_bits)
    ids = rows.select("row_id", known_id("row.doc_id").alias("id"))
    first = ids.join(groups, ids.row_id == groups.doc_id).groupBy("component_id") \
        .agg(F.min(F.struct("id", "row_id")).alias("first")).select("first.row_id")
    return rows.join(first, "row_id", "left_semi").select("row.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``folder``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
