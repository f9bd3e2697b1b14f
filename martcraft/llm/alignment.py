"""Alignment of two tokenizers over a corpus, by divide and conquer at shared cuts.

Both tokenizers cut a text into pieces; where a piece of each ends at the same byte, the text
falls into two parts that can be aligned on their own.  The search takes such a cut near the
middle of a part, found by bisecting the other tokenizer's ends, and goes on with both
halves.  A part without a cut inside is a group: the tokens that correspond to each other.
All parts of a block of texts are halved together, level by level.

Tokens of one group are linked.  How many documents hold a pair of linked tokens is counted
over the whole corpus: blocks hand in each of their pairs once, Spark adds them up, and each
block gets the counts of its own pairs back.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.packing import VOCABULARY, ByteTokenizer
from martcraft.session import stored

PIECES = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 20
BLOCKS = ("block long, docs array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups_sha256 array<string>, n_pairs array<long>, places binary, times binary, "
          "pairs array<long>, holders array<long>")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


class ByteLevel:
    """Tokenizer A: byte-level BPE over a space and the text."""

    def __init__(self, definition: str):
        self.tokenizer = ByteTokenizer(definition)
        self.tokenizer.complete.encode_special_tokens = True
        self.fast = self.tokenizer.fast
        special = {self.fast.encode_single_token(t) for t in self.fast.special_tokens_set}
        self.octets = [b"" if i in special else self.fast.decode_single_token_bytes(i) for i in range(self.fast.n_vocab)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._ids(f" {t}") for t in texts]

    def _ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # very long white space
            return np.array(self.tokenizer.complete.encode(text, add_special_tokens=False).ids, np.uint32)


class Pieces:
    """Tokenizer B: sentence pieces with byte fallback; it puts the space in front itself."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        names = [self.processor.id_to_piece(i) for i in range(size)]
        self.octets = [bytes([int(n[3:5], 16)]) if self.processor.is_byte(i) else n.replace("▁", " ").encode()
                       for i, n in enumerate(names)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.processor.encode(texts, num_threads=1)]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as ``counts`` says."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


def _cut_near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Per part, the place of an end in a[low:high] that b has too, near the middle; -1 if none."""
    cut, middle = np.full(low.size, -1), (low + high) // 2
    open_parts, reach = np.arange(low.size), 1
    while open_parts.size:
        first = np.maximum(low[open_parts], middle[open_parts] - reach + 1)
        last = np.minimum(high[open_parts], middle[open_parts] + reach)
        places = _ranges(first, last - first)
        shared = b[np.searchsorted(b, a[places])] == a[places]
        cut[np.repeat(open_parts, last - first)[shared]] = places[shared]
        whole = (first == low[open_parts]) & (last == high[open_parts])
        open_parts = open_parts[(cut[open_parts] < 0) & ~whole]
        reach *= 2
    return cut


def shared_cuts(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places in ``a`` of all ends that ``b`` has too, in order.

    ``a`` and ``b`` are ascending ends of tokens over several texts; ``sizes`` says how many of
    ``a`` each text has.  The last ends of each text are shared.
    """
    high = np.cumsum(sizes) - 1
    low, cuts = high - sizes + 1, [high]
    while low.size:
        cut = _cut_near_middle(a, b, low, high)
        low, high, cut = (x[cut >= 0] for x in (low, high, cut))
        cuts.append(cut)
        low, high = np.stack([low, cut + 1], 1).ravel(), np.stack([cut, high], 1).ravel()
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(cuts))


def _distinct(group: np.ndarray, ids: np.ndarray, vocabulary: int, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids per group: the ids, how often each occurs, and how many each group has."""
    keys, times = np.unique(group * vocabulary + ids, return_counts=True)
    return keys % vocabulary, times, np.bincount(keys // vocabulary, minlength=groups)


def _decimals(vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in decimal, one row each with room for a sign behind, and their lengths."""
    width = len(str(vocabulary)) + 1
    text = b"".join(b"%-*d" % (width, i) for i in range(vocabulary))
    rows = np.frombuffer(text, np.uint8).reshape(vocabulary, width)
    return rows, (rows != 32).sum(axis=1)


class Aligner:
    def __init__(self, a, b):
        self.a, self.b = a, b
        self.a_lengths, self.b_lengths = (np.array([len(o) for o in t.octets]) for t in (a, b))
        self.decimals, self.digits = _decimals(max(len(a.octets), len(b.octets)))

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers; none where a text is missing, empty or not given back exactly."""
        given, nothing = [i for i, t in enumerate(texts) if t], np.empty(0, np.uint32)
        ids = [nothing] * len(texts), [nothing] * len(texts)
        chosen = [texts[i] for i in given]
        for i, text, a, b in zip(given, chosen, self.a.encode(chosen), self.b.encode(chosen), strict=True):
            octets = b" " + text.encode()
            if all(b"".join(map(t.octets.__getitem__, x.tolist())) == octets for t, x in ((self.a, a), (self.b, b))):
                ids[0][i], ids[1][i] = a, b
        return ids

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray | list]:
        """What is known of each text, and its linked pairs as places in the list of all pairs."""
        a_parts, b_parts = self.tokens(texts)
        n_a, n_b = (np.array([x.size for x in parts], np.int64) for parts in (a_parts, b_parts))
        a, b = (np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64) for parts in (a_parts, b_parts))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        cuts = shared_cuts(a_ends, b_ends, n_a[n_a > 0])
        a_close, b_close = cuts + 1, np.searchsorted(b_ends, a_ends[cuts]) + 1
        a_sizes, b_sizes = np.diff(a_close, prepend=0), np.diff(b_close, prepend=0)
        groups = np.arange(cuts.size)
        text_of = np.repeat(np.arange(n_a.size), n_a)[cuts]

        a_ids, a_times, a_held = _distinct(np.repeat(groups, a_sizes), a, len(self.a.octets), cuts.size)
        b_ids, b_times, b_held = _distinct(np.repeat(groups, b_sizes), b, len(self.b.octets), cuts.size)
        left = np.repeat(np.arange(a_ids.size), np.repeat(b_held, a_held))
        right = _ranges(np.repeat(np.cumsum(b_held) - b_held, a_held), np.repeat(b_held, a_held))
        every = len(self.a.octets) * len(self.b.octets)
        keys = np.repeat(text_of, a_held * b_held) * every + a_ids[left] * len(self.b.octets) + b_ids[right]
        order = np.argsort(keys)
        new = np.flatnonzero(np.diff(keys[order], prepend=-1))
        times = np.add.reduceat((a_times[left] * b_times[right])[order], new) if new.size else new
        pairs, places, holders = np.unique(keys[order][new] % every, return_inverse=True, return_counts=True)

        def per_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(text_of, values, n_a.size).astype(np.int64)

        return {"n_a": n_a, "n_b": n_b, "n_groups": per_text(None), "n_links": per_text(a_sizes * b_sizes),
                "groups_sha256": self._digests(a, b, a_close, b_close, n_a, n_b),
                "n_pairs": np.bincount(keys[order][new] // every, minlength=n_a.size),
                "places": places, "times": times, "pairs": pairs, "holders": holders}

    def _digests(self, a: np.ndarray, b: np.ndarray, a_close: np.ndarray, b_close: np.ndarray,
                 n_a: np.ndarray, n_b: np.ndarray) -> list[str]:
        """Digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        a_sizes, b_sizes = np.diff(a_close, prepend=0), np.diff(b_close, prepend=0)
        ids, signs = np.empty(a.size + b.size, np.int64), np.full(a.size + b.size, ord(","), np.uint8)
        ids[np.arange(a.size) + np.repeat(b_close - b_sizes, a_sizes)] = a
        ids[np.arange(b.size) + np.repeat(a_close, b_sizes)] = b
        signs[a_close + b_close - b_sizes - 1] = ord("|")
        signs[a_close + b_close - 1] = ord(";")
        letters, lengths = self.decimals[ids], self.digits[ids]
        letters[np.arange(ids.size), lengths] = signs
        written = letters[np.arange(letters.shape[1]) <= lengths[:, None]].tobytes()
        ends = np.r_[0, np.cumsum(lengths + 1)][np.r_[0, np.cumsum(n_a + n_b)]].tolist()
        return [hashlib.sha256(written[s:e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:], strict=False)]


def _aligned_blocks(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    with open(byte_vocabulary, encoding="utf-8") as file, open(piece_model, "rb") as model:
        sent = docs.sparkSession.sparkContext.broadcast((file.read(), model.read()))
    names = [c.split()[0] for c in BLOCKS.split(", ")]

    def row(aligner: Aligner, number: int, ids: list, texts: list) -> pa.RecordBatch:
        found = aligner.align(texts)
        found |= {"places": found["places"].astype("<u4").tobytes(), "times": found["times"].astype("<i8").tobytes()}
        values = [number, ids, *[found[c] for c in names[2:]]]
        kinds = [pa.int64(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), pa.binary(),
                 *[pa.list_(pa.int64())] * 2]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model = sent.value
        aligner = Aligner(ByteLevel(definition), Pieces(model))
        number, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc)
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= BLOCK_BYTES:
                    yield row(aligner, number, ids, texts)
                    number, ids, texts, held = number + 1, [], [], 0
        if ids:
            yield row(aligner, number, ids, texts)

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, BLOCKS))


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Per document its tokens, groups and links, and how common its linked pairs are.

    ``docs`` has doc_id and text; the paths name a byte-level BPE vocabulary (JSON) and a
    sentence-piece model.  n_best counts the links whose pair is held by as many documents as
    any pair of the same first token, count_sum adds up the documents over all links.  A null
    or empty text, or one that a tokenizer does not give back exactly, has no tokens and zeros.
    Rows with the same doc_id, or none, count as documents of their own.  A text is held whole.
    """
    blocks = _aligned_blocks(docs, byte_vocabulary, piece_model)
    with open(piece_model, "rb") as model:
        second = sentencepiece.SentencePieceProcessor(model_proto=model.read()).get_piece_size()
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p")) \
        .select("block", "place", "p.pairs", "p.holders")
    counts = stored(asked.groupBy("pairs").agg(F.sum("holders").alias("documents")))
    first = F.floor(F.col("pairs") / second)
    # One row per token of the first vocabulary at most, so small enough to send to all tasks.
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    counted = counts.join(F.broadcast(most), first == F.col("first")).select(
        "pairs", "documents", (F.col("documents") == F.col("most")).alias("best"))
    answers = asked.join(counted, "pairs").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("place", "documents", "best"))).alias("answers"))
    columns = [c.split()[0] for c in BLOCKS.split(", ")][1:10]
    names = [c.split()[0] for c in RESULT.split(", ")]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                docs, n_a, n_b, n_groups, n_links, digests, n_pairs = (batch.column(c)[i].values for c in range(7))
                places = np.frombuffer(batch.column(7)[i].as_py(), "<u4")
                times = np.frombuffer(batch.column(8)[i].as_py(), "<i8")
                documents, best = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) if batch.column(c)[i].is_valid
                                   else np.empty(0, np.int64) for c in (9, 10))
                ends = np.r_[0, np.cumsum(n_pairs.to_numpy())]
                total, common = (np.diff(np.r_[0, np.cumsum(times * v[places].astype(np.int64))][ends]) for v in (documents, best))
                yield pa.RecordBatch.from_arrays([docs, n_a, n_b, n_groups, n_links, pa.array(common), pa.array(total), digests], names)

    return blocks.join(answers, "block", "left").select(
        *columns, "answers.documents", "answers.best").mapInArrow(finish, RESULT)


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of two public tokenizers over the ``documents`` table in ``folder``."""
    path = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"),
                            os.path.join(path, VOCABULARY), os.path.join(path, PIECES))
