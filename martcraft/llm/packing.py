"""Packing tokenized documents into training sequences by vector bin packing.

A sequence has limits on three sizes at once: tokens, segments and loss-bearing tokens.
Each task keeps a few sequences open and puts every piece of a document into the one where
the dot product of the piece with the free capacity is highest; what does not fit is cut
off and placed next.  When a task ends, or a sequence runs out of segments, the remainder
is divided at powers of two, lengths which need no padding.

Documents stay where they are read: there is no shuffle, and a task holds the pieces of
its open sequences only.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: The published split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CLOSING_ID = 0
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary, given as the text of its JSON file.

    Encodes with tiktoken, which is several times faster and gives the same ids; texts its
    pattern matcher gives up on (very long white space) go to the tokenizers library.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        octet = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(octet[c] for c in word): i for word, i in parsed["model"]["vocab"].items()
                 if word not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.complete = Tokenizer.from_str(definition)
        self.sizes = np.ones(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for octets, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.sizes[i] = len(octets)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.complete.encode(text, add_special_tokens=False).ids, np.uint32)


def loss_count(text: str, spans: list[dict] | None, sizes: np.ndarray) -> np.ndarray:
    """Running count, from 0, of the tokens that touch a span of ``text``.

    ``spans`` are (start, length) in code points, ``sizes`` the tokens' lengths in bytes.
    """
    ends, bears = np.cumsum(sizes), np.zeros(sizes.size, bool)
    for span in spans or []:
        begin = len(text[:span["start"]].encode())
        end = begin + len(text[span["start"]:span["start"] + span["length"]].encode())
        if end > begin:
            bears[np.searchsorted(ends, begin, side="right"):np.searchsorted(ends, end) + 1] = True
    return np.r_[0, np.cumsum(bears)]


@dataclass
class Limits:
    """Most tokens, segments and loss-bearing tokens of a sequence."""
    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


class Packer:
    """Packs pieces (document, start, ids, total ids, loss-bearing ids among them)."""

    def __init__(self, first_id: int, limits: Limits, open_sequences: int = 16):
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.free = np.tile(self.most, (open_sequences, 1))
        self.held: list[list[tuple]] = [[] for _ in range(open_sequences)]
        self.next_id = first_id
        self.rows: list[tuple] = []

    def add(self, doc: int, ids: np.ndarray, loss: np.ndarray) -> None:
        """Place a whole document; ``loss`` holds the running count of loss-bearing ids from 0."""
        start, tokens = 0, int(self.most[0])
        while start < ids.size:
            whole = start + tokens
            if whole <= ids.size and loss[whole] - loss[start] <= self.most[2]:
                self._write([(doc, start, ids[start:whole], ids.size)])
                start = whole
                continue
            size = np.array([min(ids.size - start, tokens), 1, loss[min(ids.size, whole)] - loss[start]])
            best = int(np.argmax((self.free / self.most) @ (size / self.most)))
            end = min(ids.size, start + int(self.free[best, 0]))
            end = min(end, int(np.searchsorted(loss, loss[start] + self.free[best, 2], side="right")) - 1)
            if end > start:
                self.held[best].append((doc, start, ids[start:end], ids.size))
                self.free[best] -= (end - start, 1, loss[end] - loss[start])
            if end == start or self.free[best].min() < 1:
                self._close(best)
            start = end

    def _close(self, index: int) -> None:
        pieces, self.held[index] = self.held[index], []
        self.free[index] = self.most
        self._write_unpadded(pieces)

    def _write_unpadded(self, pieces: list[tuple]) -> None:
        """Write pieces as one full sequence, or as sequences with power-of-two lengths."""
        left = sum(p[2].size for p in pieces)
        while left:
            room = int(self.most[0]) if left == self.most[0] else 1 << (left.bit_length() - 1)
            left -= room
            chosen = []
            while room:
                doc, start, ids, total = pieces.pop(0)
                if ids.size > room:
                    pieces.insert(0, (doc, start + room, ids[room:], total))
                    ids = ids[:room]
                chosen.append((doc, start, ids, total))
                room -= ids.size
            self._write(chosen)

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, ids.size, total, self.next_id, offset, ids.astype("<u4").tobytes()))
            offset += ids.size
        self.next_id += 1

    def finish(self) -> None:
        """Close all open sequences, filling up each from the next while limits allow."""
        for index in range(len(self.held)):
            self._close(index)

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def pack(docs: DataFrame, vocabulary: str, limits: Limits | None = None, loss_spans: str | None = None) -> DataFrame:
    """One row per piece: document, place in it, sequence, place there, and the ids.

    ``docs`` has doc_id and text; ``vocabulary`` is the path of a tokenizer's JSON file.
    A document's ids are its text's and a closing 0, which bears no loss; a null or empty
    text is the closing id alone.  Every id lies in exactly one piece; tokens holds a
    piece's ids as little-endian unsigned 32-bit numbers.

    ``loss_spans`` names a column with the parts of the text that bear loss, as arrays of
    (start, length) in code points like those of formatted conversations; null means none.
    Without it the whole text bears loss.
    """
    limits = limits or Limits()
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(definition.value)
        packer = Packer(TaskContext.get().partitionId() << 40, limits)
        for batch in batches:
            spans = batch.column(2) if loss_spans else pa.nulls(batch.num_rows)
            for doc, value, own in zip(batch.column(0).to_pylist(), batch.column(1), spans, strict=True):
                text = value.as_py() or ""
                ids = tokenizer.encode(text)
                loss = loss_count(text, own.as_py(), tokenizer.sizes[ids]) if loss_spans else np.arange(ids.size + 1)
                ids, loss = np.append(ids, np.uint32(CLOSING_ID)), np.append(loss, loss[-1])
                packer.add(doc, ids, loss)
                if len(packer.rows) >= 4096:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    spans = [F.col(loss_spans)] if loss_spans else []
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *spans).mapInArrow(run, PIECES)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Pieces of the packed ``documents`` table in ``folder``, with checksums of their ids."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return with_checksums(pack(spark.read.parquet(f"{folder}/documents.parquet"), path))
