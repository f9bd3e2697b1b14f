"""Removal of word passages that an earlier document already has, by level-wise doubling.

A passage of 13 words can only repeat if the shorter ones inside it do.  The search starts
with windows of about half the length, taking from each stretch the one with the smallest
hash, so that equal stretches agree on it; those found more than once are extended to twice
the length, at most the full one, and so on until none survives or the full length is
reached.  There the smallest document of each window decides which copies go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from martcraft.llm.blocks import (QUESTION, Block, Rolling, answered, bucket_count, first_keys, for_each_block,
                                  key_index, mixed, questions, repeats, surviving, text_blocks)
from martcraft.llm.rows import with_missing_ids

#: Shortest windows of the search; shorter ones repeat by chance.
LEAST_WORDS = 5
SHORT_WORD = 128
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def level_lengths(window: int) -> list[int]:
    """Window lengths from the first level to ``window``, each at most twice the one before."""
    lengths = [window]
    while (shorter := -(-lengths[0] // 2)) >= min(LEAST_WORDS, window - 1) and shorter < lengths[0]:
        lengths.insert(0, shorter)
    return lengths if len(lengths) > 1 else [max(1, window - 1), window]


class Words:
    """Words of a block: where they start and end, which text they belong to, and their hashes."""

    def __init__(self, block: Block):
        inside = ~SPACE[block.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        inner = block.bounds[1:-1]
        inner = inner[(inner > 0) & (inner < block.data.size)]
        first[inner] |= inside[inner]
        last[inner - 1] |= inside[inner - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(block.bounds, self.starts, side="right") - 1
        self.rolling = Rolling(self._hashes(block))

    def _hashes(self, block: Block) -> np.ndarray:
        """Hash of each word.

        Rolling hashes of long patterns of two letters can be made to agree, so words beyond
        SHORT_WORD bytes have one that cannot.
        """
        letters = Rolling(mixed(block.data.astype(np.uint64) + np.uint64(1)))
        hashes = letters.of(self.starts, self.ends)
        for word in np.flatnonzero(self.ends - self.starts > SHORT_WORD):
            hashes[word] = xxhash.xxh64_intdigest(block.data[self.starts[word]:self.ends[word]].tobytes())
        return hashes

    def windows(self, length: int) -> np.ndarray:
        """Hash of the window that starts at each word, across texts too."""
        return self.rolling.windows(length)

    def within(self, length: int) -> np.ndarray:
        """Starts of the windows that lie in one text."""
        count = max(self.starts.size - length + 1, 0)
        return np.flatnonzero(self.text[:count] == self.text[length - 1:length - 1 + count])


def _stands_earlier(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a key also stands in a document smaller than the one given with it."""
    order = np.lexsort((docs, keys))
    first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]]) if keys.size else np.empty(0, np.int64)
    lowest = np.repeat(docs[order][first], np.diff(np.r_[first, keys.size]))
    earlier = np.empty(keys.size, bool)
    earlier[order] = docs[order] > lowest
    return earlier


def lowest_document(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest document of each, and each key's place among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    lowest = np.full(distinct.size, np.iinfo(np.int64).max)
    np.minimum.at(lowest, place, docs)
    return distinct, lowest, place


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every document.

    ``docs`` has doc_id and text.  A word goes if a window that covers it also
    starts in a document with a smaller doc_id; windows are judged on the input.  Repeats
    within one document, or between rows with the same doc_id, stay; rows without one come
    after all others.  Null and blank texts have no words.  kept_sha256 is the
    digest of the remaining words, joined by single spaces.
    """
    lengths, blocks = level_lengths(window), text_blocks(docs)
    buckets = bucket_count(blocks)

    for level in range(len(lengths)):
        last = level == len(lengths) - 1

        def ask(block: Block, answers: list[bytes], last: bool = last) -> Iterator[pa.RecordBatch]:
            words = Words(block)
            if not answers:
                distinct, more = first_keys(words, lengths)
            else:
                starts, keys = surviving(words, lengths, answers)
                distinct, more, _ = lowest_document(keys, block.ids[words.text[starts]])
                if not last:
                    more = np.bincount(key_index(keys), minlength=distinct.size) > 1
            yield from questions(block.number, buckets, distinct, more)

        asked = for_each_block(blocks, ask, QUESTION)
        blocks = answered(blocks, asked, np.int64, _stands_earlier) if last else answered(blocks, asked, bool, repeats)

    def cut(block: Block, answers: list[bytes]) -> Iterator[pa.RecordBatch]:
        words = Words(block)
        starts, keys = surviving(words, lengths, answers[:-1])
        docs_of = block.ids[words.text[starts]]
        _, lowest, place = lowest_document(keys, docs_of)
        earlier = np.frombuffer(answers[-1], bool)
        gone = starts[earlier[place] | (docs_of > lowest[place])]
        depth = np.zeros(words.starts.size + window + 1, np.int64)
        np.add.at(depth, gone, 1)
        np.add.at(depth, gone + window, -1)
        removed = np.cumsum(depth)[:words.starts.size] > 0
        bounds = np.searchsorted(words.text, np.arange(block.ids.size + 1))
        data, digests = block.data.tobytes(), []
        spans = [words.starts.tolist(), words.ends.tolist(), removed.tolist()]
        for s, e in zip(bounds[:-1], bounds[1:], strict=True):
            kept = b" ".join([data[a:b] for a, b, r in zip(*[x[s:e] for x in spans], strict=True) if not r])
            digests.append(hashlib.sha256(kept).hexdigest())
        total = np.r_[0, np.cumsum(removed)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids), pa.array(np.diff(bounds)), pa.array(total[bounds[1:]] - total[bounds[:-1]]),
             pa.array(digests, pa.string())], [c.split()[0] for c in RESULT.split(", ")])

    return with_missing_ids(for_each_block(blocks, cut, RESULT))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every row of the ``documents`` table."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
