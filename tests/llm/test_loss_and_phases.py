"""Loss-bearing spans limit sequences, and the search adds up few totals."""

from __future__ import annotations

import os

import numpy as np

from martcraft.llm import packing, search

SPANS = "array<struct<start:int,length:int>>"


def test_loss_limit_closes_a_sequence_first(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    text = "Größe one two three four five"  # the last 20 letters, four words, bear loss
    docs = spark.createDataFrame([(i, text, [(10, 19)]) for i in range(400)] + [(400, text, None), (401, None, [])],
                                 f"doc_id long, text string, answer {SPANS}").coalesce(1)
    with open(vocabulary, encoding="utf-8") as file:
        tokenizer = packing.ByteTokenizer(file.read())
    ids = tokenizer.encode(text)
    loss = packing.loss_count(text, [{"start": 10, "length": 19}], tokenizer.sizes[ids])
    assert loss[-1] == 4 and loss[-5] == 0

    def sequences(loss_tokens: int) -> list[tuple[int, int]]:
        """Tokens and loss-bearing ones of each sequence."""
        held: dict = {}
        limits = packing.Limits(tokens=64, segments=50, loss_tokens=loss_tokens)
        for p in packing.pack(docs, vocabulary, limits, loss_spans="answer").collect():
            within = loss[min(p.start + p.length, ids.size)] - loss[min(p.start, ids.size)] if p.doc_id < 400 else 0
            tokens, bearing = held.get(p.sequence_id, (0, 0))
            held[p.sequence_id] = tokens + p.length, bearing + within
        assert sum(tokens for tokens, _ in held.values()) == 401 * (ids.size + 1) + 1
        return list(held.values())

    free, limited = sequences(64), sequences(8)
    assert max(bearing for _, bearing in free) > 8 >= max(bearing for _, bearing in limited)
    assert sum(tokens == 64 for tokens, _ in free) > sum(tokens == 64 for tokens, _ in limited)


def test_few_totals_are_added_up():
    rng = np.random.default_rng(5)
    rows, query = rng.integers(-50, 50, (5000, 32)), rng.integers(-50, 50, (1, 32))
    rows[:10] = query + rng.integers(-5, 5, (10, 32))
    partial = search._products(rows, query)[:, 0]
    totals = partial.sum(axis=0)
    listed = search._candidates(partial, 5, None)
    cutoff = np.sort(totals[listed])[-5]
    chosen = search._candidates(partial, 5, cutoff)
    assert listed.size <= 4 * 6 and chosen.size < 2500
    assert set(np.flatnonzero(totals >= cutoff)) <= set(chosen)
