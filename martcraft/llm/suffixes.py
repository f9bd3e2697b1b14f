"""Removal of repeated byte strings, found in suffix arrays built by linear grouping.

A string of 100 bytes can only repeat if the 32-byte string with the smallest hash inside it
does.  Around such strings a longer anchor of 86 bytes is chosen the same way, by content, so
that all copies of a 100-byte string meet under one anchor.  What surrounds the anchor, 14
bytes at most on either side, decides which of its 100-byte strings are equal: the task that
holds an anchor writes each distinct surrounding as a short text with the anchor as a single
letter, builds one suffix array over them, and reads equal strings off neighbouring suffixes.
An anchor at the edge of a very common passage has other surroundings in nearly every document.
Its 100-byte strings are dealt by content to many smaller groups, in which equal ones still meet.

The suffix array is built in two linear phases.  The first groups suffixes by their longest
Lyndon prefix, from the highest group down; pointers to the previous smaller suffix tell
which suffixes of lower groups go on with the group at hand and move up.  The second phase
emits the order inside the groups along the same pointers; nothing is renamed or recursed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.blocks import (QUESTION, Block, Rolling, answered, bucket_count, first_keys, for_each_block,
                                  mixed, questions, repeats, sliding_first_minimum, surviving, text_blocks)
from martcraft.llm.rows import with_missing_ids

LENGTH = 100
PROBE = 32
MARGIN = 14
ANCHOR = LENGTH - MARGIN
EVERY_WINDOW = (1 << (MARGIN + 1)) - 1
FRAGMENTS_AT_ONCE = 8192
#: One of so many blocks is looked at to find crowded anchors.
BLOCKS_PER_SAMPLE = 8
#: Hashes of crowded anchors in ascending order, and into how many groups each is dealt.
Crowded = tuple[np.ndarray, np.ndarray]
NOT_CROWDED: Crowded = (np.empty(0, np.uint64), np.empty(0, np.uint64))
#: What a block tells about a fragment: its first place, how far it reaches to either side of
#: the anchor, and the bytes there.
FRAGMENT = np.dtype([("doc", "<i8"), ("place", "<i8"), ("before", "u1"), ("after", "u1"),
                     ("left", "u1", MARGIN), ("right", "u1", MARGIN)])
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order; its letters are integers above 0."""
    text = [*text, 0]
    size = len(text)
    members: list[list[int]] = []
    group_of = [0] * size
    letters: dict[int, int] = {}
    for group, letter in enumerate(sorted(set(text))):
        letters[letter] = group
        members.append([])
    for i, letter in enumerate(text):
        group_of[i] = letters[letter]
        members[letters[letter]].append(i)
    lower = list(range(-1, len(members) - 1))
    higher = [*range(1, len(members)), -1]
    smaller = [-1] * size  # previous suffix in a lower group
    grouped = [False] * size
    descending = []
    group = len(members) - 1
    while group >= 0:
        own = [i for i in members[group] if group_of[i] == group]
        members[group] = own
        descending.append(group)
        followed: dict[tuple[int, int], list[int]] = {}
        last, times = -1, 0
        for i in own:
            j = i - 1
            while j >= 0 and grouped[j]:
                j = smaller[j]
            smaller[i] = j
            grouped[i] = True
            if j == last:
                times += 1
                continue
            if last >= 0:
                followed.setdefault((times, group_of[last]), []).append(last)
            last, times = j, 1
        if last >= 0:
            followed.setdefault((times, group_of[last]), []).append(last)
        for times, below in sorted(followed, reverse=True) if len(followed) > 1 else followed:
            moved = followed[times, below]
            new, above = len(members), higher[below]
            members.append(moved)
            lower.append(below)
            higher.append(above)
            higher[below] = new
            lower[above] = new
            for i in moved:
                group_of[i] = new
        group = lower[group]

    slot, filled = [0] * len(members), 0
    for group in reversed(descending):
        slot[group] = filled
        filled += len(members[group])
    order = [-1] * size
    order[0] = size - 1
    placed = [False] * size
    for i in range(size):
        j = order[i] - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            group = group_of[j]
            order[slot[group]] = j
            slot[group] += 1
            j = smaller[j]
    return order[1:]


class Octets:
    """The bytes of a block as a sequence of windows."""

    def __init__(self, block: Block):
        self.bounds = block.bounds
        self.rolling = Rolling(mixed(block.data.astype(np.uint64) + np.uint64(1)))
        self.size = block.data.size

    def windows(self, length: int) -> np.ndarray:
        return self.rolling.windows(length)

    def within(self, length: int) -> np.ndarray:
        fits = np.zeros(self.size + 1, np.int64)
        whole = np.diff(self.bounds) >= length
        np.add.at(fits, self.bounds[:-1][whole], 1)
        np.add.at(fits, self.bounds[1:][whole] - length + 1, -1)
        return np.flatnonzero(np.cumsum(fits) > 0)


def beyond_head(heads: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each entry of a sorted group stands at a later place than the group's head.

    Rows with the same doc_id can have equal places; neither is then earlier.
    """
    head = np.maximum.accumulate(np.where(heads, np.arange(heads.size), 0))
    return (docs != docs[head]) | (places != places[head])


def fragments(block: Block, answers: list[bytes], crowded: Crowded) -> tuple:
    """The block's fragments, one per anchor, with the first and last window around each.

    Around a crowded anchor each window is a fragment, with a key that depends on its content.
    Returns anchor positions, first and last window starts, keys, documents, kinds, a sort
    order by key, which fragments, in that order, are the first of their kind in the block,
    and which stand later than the first.
    """
    octets = Octets(block)
    starts, _ = surviving(octets, [PROBE, LENGTH], answers)
    lowest, shift = sliding_first_minimum(octets.windows(ANCHOR), MARGIN + 1)
    best, anchors = lowest[starts], starts + shift[starts]
    best = mixed(best)  # the smallest hashes would crowd the first buckets
    dealt = np.isin(best, crowded[0])
    windows = octets.rolling.of(starts[dealt], starts[dealt] + LENGTH)
    best[dealt] = mixed(best[dealt] + windows % crowded[1][np.searchsorted(crowded[0], best[dealt])])
    new = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | dealt[1:]]) if starts.size else np.empty(0, np.int64)
    last = starts[np.r_[new[1:], starts.size] - 1] if new.size else new
    anchors, first, keys = anchors[new], starts[new], best[new]
    kinds = octets.rolling.of(first, last + LENGTH) + (anchors - first).astype(np.uint64)
    text = np.searchsorted(block.bounds, anchors, side="right") - 1
    docs, places = block.ids[text], anchors - block.bounds[text]
    order = np.lexsort((places, docs, kinds, keys))
    heads = np.r_[True, (kinds[order][1:] != kinds[order][:-1]) | (keys[order][1:] != keys[order][:-1])] if new.size else new
    heads = heads.astype(bool)
    return anchors, first, last, keys, docs, kinds, order, heads, beyond_head(heads, docs[order], places[order])


def described(block: Block, parts: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Sorted anchor hashes and FRAGMENT records of the first fragments of each kind."""
    anchors, first, last, keys, docs, _, order, heads, _ = parts
    chosen = order[heads]
    records = np.zeros(chosen.size, FRAGMENT)
    at, text = anchors[chosen], np.searchsorted(block.bounds, anchors[chosen], side="right") - 1
    records["doc"], records["place"] = docs[chosen], at - block.bounds[text]
    records["before"], records["after"] = at - first[chosen], last[chosen] + MARGIN - at
    data = np.pad(block.data, MARGIN)
    steps = np.arange(MARGIN)
    left = data[(at[:, None] + steps)]
    right = data[(at[:, None] + MARGIN + ANCHOR + steps)]
    records["left"] = np.where(steps >= MARGIN - records["before"][:, None], left, 0)
    records["right"] = np.where(steps < records["after"][:, None], right, 0)
    return keys[chosen], records


def crowded_anchors(blocks: DataFrame) -> Crowded:
    """Anchors with more different fragments than go together, estimated from some blocks.

    The estimate only decides how windows are grouped; any gives the same result.
    """
    def kinds(block: Block, answers: list[bytes]) -> Iterator[pa.RecordBatch]:
        _, _, _, keys, _, kinds, order, heads, _ = fragments(block, answers, NOT_CROWDED)
        first = order[heads]
        yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(kinds[first].view(np.int64))],
                                         ["anchor", "kind"])

    sample = blocks.where(F.pmod(F.xxhash64("block"), F.lit(BLOCKS_PER_SAMPLE)) == 0)
    found = for_each_block(sample, kinds, "anchor long, kind long").distinct().groupBy("anchor").count() \
        .where(F.col("count") * BLOCKS_PER_SAMPLE > FRAGMENTS_AT_ONCE).collect()
    anchors = np.array([r["anchor"] for r in found], np.int64).view(np.uint64)
    windows = np.array([r["count"] for r in found], np.uint64) * np.uint64(BLOCKS_PER_SAMPLE * (MARGIN + 1))
    order = np.argsort(anchors)
    return anchors[order], windows[order] // np.uint64(FRAGMENTS_AT_ONCE) + np.uint64(1)


def equal_windows(anchors: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Bits of the windows that stand earlier under the same anchor; all fragments differ."""
    steps, count = np.arange(MARGIN), anchors.size
    letters = np.zeros((count, 2 * MARGIN + 2), np.int64)
    letters[:, :MARGIN] = np.where(steps >= MARGIN - found["before"][:, None], found["left"].astype(np.int64) + 2, 0)
    letters[:, MARGIN] = anchors + 258
    letters[:, MARGIN + 1:-1] = np.where(steps < found["after"][:, None], found["right"].astype(np.int64) + 2, 0)
    letters[:, -1] = 1
    used = letters.ravel() > 0
    text = letters.ravel()[used]
    anchor_at = (np.cumsum(used) - 1).reshape(letters.shape)[:, MARGIN]

    lead = np.arange(MARGIN + 1)
    fragment, lead = np.nonzero((lead <= found["before"][:, None]) & (MARGIN - lead <= found["after"][:, None]))
    window = np.full(text.size, -1)
    window[anchor_at[fragment] - lead] = np.arange(fragment.size)
    order = np.array(suffix_array(text.tolist()))
    order = order[window[order] >= 0]
    same = np.ones(max(order.size - 1, 0), bool)
    for step in range(MARGIN + 1):
        same &= text[order[1:] + step] == text[order[:-1] + step]
    group = np.empty(fragment.size, np.int64)
    group[window[order]] = np.cumsum(np.r_[True, ~same])[:order.size]
    docs, places = found["doc"][fragment], found["place"][fragment] - lead
    ranked = np.lexsort((places, docs, group))
    heads = np.r_[True, group[ranked][1:] != group[ranked][:-1]]
    later = ranked[beyond_head(heads, docs[ranked], places[ranked])]
    bits = np.zeros(count, np.uint16)
    np.bitwise_or.at(bits, fragment[later], (1 << lead[later]).astype(np.uint16))
    return bits


def earlier_windows(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Per fragment, a bit for each window that also stands at an earlier place.

    Bit n is the window that starts n bytes before the anchor.
    """
    replies = np.zeros(keys.size, np.uint16)
    if not keys.size:
        return replies
    kind = keys.copy()
    for column in (found["before"], found["after"], *found["left"].T, *found["right"].T):
        kind = mixed(kind + column)
    order = np.lexsort((found["place"], found["doc"], kind))
    head = np.r_[True, kind[order][1:] != kind[order][:-1]]
    firsts = order[head]
    firsts = firsts[np.argsort(keys[firsts], kind="stable")]
    _, anchor, counts = np.unique(keys[firsts], return_inverse=True, return_counts=True)
    firsts, anchor = firsts[counts[anchor] > 1], anchor[counts[anchor] > 1]
    start = 0
    while start < firsts.size:  # anchors are independent; a few thousand fragments go together
        end = np.searchsorted(anchor, anchor[min(start + FRAGMENTS_AT_ONCE, firsts.size) - 1], side="right")
        part = firsts[start:end]
        replies[part] = equal_windows(anchor[start:end] - anchor[start], found[part])
        start = end
    later = beyond_head(head, found["doc"][order], found["place"][order])
    of_head = replies[order[head]][np.cumsum(head) - 1]
    replies[order] = np.where(later, EVERY_WINDOW, of_head)  # later: the whole fragment stands earlier
    return replies


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every document.

    ``docs`` has doc_id and text.  A byte goes if a string of LENGTH bytes that covers it also
    starts earlier: in a document with a smaller doc_id, or further ahead in the same one.
    Rows with the same doc_id count as one document, in which equal places are not earlier;
    rows without one come after all others.  Strings never reach across texts and are judged
    on the input.  A null or empty text has no bytes.  n_spans counts the removed runs,
    kept_sha256 digests the rest.
    """
    blocks = text_blocks(docs)
    buckets = bucket_count(blocks)

    def probe(block: Block, answers: list[bytes]) -> Iterator[pa.RecordBatch]:
        yield from questions(block.number, buckets, *first_keys(Octets(block), [PROBE, LENGTH]))

    def describe(block: Block, answers: list[bytes]) -> Iterator[pa.RecordBatch]:
        yield from questions(block.number, buckets, *described(block, fragments(block, answers, crowded)))

    def cut(block: Block, answers: list[bytes]) -> Iterator[pa.RecordBatch]:
        anchors, first, last, _, _, _, order, heads, later = fragments(block, answers[:1], crowded)
        bits = np.empty(anchors.size, np.uint16)
        bits[order] = np.where(later, EVERY_WINDOW, np.frombuffer(answers[1], np.uint16)[np.cumsum(heads) - 1])
        size = block.data.size
        depth = np.zeros(size + LENGTH + 1, np.int32)
        for lead in range(MARGIN + 1):
            start = anchors - lead
            start = start[(bits >> lead & 1).astype(bool) & (start >= first) & (start <= last)]
            depth[start] += 1  # starts differ within one lead
            depth[start + LENGTH] -= 1
        removed = np.cumsum(depth[:size]) > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        inner = block.bounds[:-1][block.bounds[:-1] < size]
        begins[inner] = removed[inner]
        gone, runs = np.r_[0, np.cumsum(removed)], np.r_[0, np.cumsum(begins)]
        low, high = block.bounds[:-1], block.bounds[1:]
        digests = [hashlib.sha256(block.data[s:e][~removed[s:e]].tobytes()).hexdigest()
                   for s, e in zip(low, high, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids), pa.array(high - low), pa.array(gone[high] - gone[low]),
             pa.array(runs[high] - runs[low]), pa.array(digests, pa.string())],
            [c.split()[0] for c in RESULT.split(", ")])

    blocks = answered(blocks, for_each_block(blocks, probe, QUESTION), bool, repeats)
    crowded = crowded_anchors(blocks)
    blocks = answered(blocks, for_each_block(blocks, describe, QUESTION), FRAGMENT, earlier_windows)
    return with_missing_ids(for_each_block(blocks, cut, RESULT))


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings leaves of every row of the ``documents`` table."""
    return remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
