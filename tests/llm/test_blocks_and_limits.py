"""Even buckets, hashes that patterns cannot fool, and thresholds that move smoothly."""

from __future__ import annotations

import random

import numpy as np
import zstandard
from pyspark.sql import functions as F

from martcraft.llm import passages, quality, suffixes
from martcraft.llm.blocks import Block, first_keys, mixed, sliding_first_minimum


def _block(text: bytes) -> Block:
    return Block(0, np.array([1]), np.array([len(text)]), zstandard.compress(text))


def test_keys_are_dealt_evenly():
    rng = random.Random(2)
    text = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(60_000)).encode()
    for sequence, lengths in ((suffixes.Octets(_block(text)), [suffixes.PROBE, suffixes.LENGTH]), (passages.Words(_block(text)), [7, 13])):
        keys, _ = first_keys(sequence, lengths)
        buckets = np.bincount((keys >> np.uint64(59)).astype(int), minlength=32)
        assert (np.sort(keys) == keys).all() and buckets.max() < 1.4 * keys.size / 32


def test_first_minimum():
    values = np.random.default_rng(0).integers(0, 9, 200).astype(np.uint64)
    for width in (1, 2, 7, 15, 200):
        lowest, place = sliding_first_minimum(values, width)
        expected = [values[i:i + width] for i in range(200 - width + 1)]
        assert lowest.tolist() == [min(v) for v in expected] and place.tolist() == [int(np.argmin(v)) for v in expected]
    assert sliding_first_minimum(values[:5], 15)[0].size == 0


def test_long_patterned_words_differ(spark):
    first = "a"
    for _ in range(12):  # a pattern on which rolling hashes modulo a power of two agree
        first += first.translate({97: 98, 98: 97})
    second = first.translate({97: 98, 98: 97})
    hashes = passages.Words(_block(f"{first} {second} {first}".encode())).windows(1)
    assert hashes[0] == hashes[2] != hashes[1]
    context = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{first} {context}"), (2, f"{second} {context}")], "doc_id long, text string")
    assert [r.n_removed for r in passages.remove_repeated_passages(docs).collect()] == [0, 0]


def test_limits_move_smoothly_with_the_size_of_a_source(spark):
    def limit(documents: int) -> float:
        plain, symbols = (F.struct(*[F.lit(v).cast("long").alias(c) for c, v in {
            "n_words": 100, "word_chars": 500, "n_symbols": n, "n_lines": 5, "n_dup_lines": 0, "n_repeat_words": 0}.items()])
            for n in (0, 200))
        rows = spark.range(2000).select(F.lit("en").alias("lang"), F.lit("web").alias("source"), plain.alias("measures")) \
            .union(spark.range(documents).select(F.lit("en"), F.lit("formulas"), symbols))
        return quality.thresholds(rows).where("for_source = 'formulas'").first().most_symbol_share

    few, below, at, above, many = map(limit, (1, 49, 50, 51, 5000))
    assert few < below < at < above < many
    assert above - at < 0.01 and at - below < 0.01 and few < 0.1 and many > 0.4


def test_mixing_keeps_keys_apart():
    keys = np.arange(1 << 16, dtype=np.uint64) << np.uint64(20)
    assert np.unique(mixed(keys)).size == keys.size
