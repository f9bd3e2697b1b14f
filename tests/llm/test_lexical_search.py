"""Ranked lexical search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from martcraft.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, k):
    own = {doc: _terms(text) for doc, text in docs}
    total, length = sum(map(bool, own.values())), sum(map(len, own.values()))
    holders = Counter(t for terms in own.values() for t in set(terms))
    rows = []
    for item, text in items:
        scores = []
        for doc, terms in own.items():
            m = 75 + 25 * len(terms) * total // length
            times, score = Counter(terms), 0
            for term in _terms(text):
                if times[term]:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                    score += weight * (10 ** 9 * times[term] // (1000 * times[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(rows)


def test_ranking_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(lexical, "TREE_DOCUMENTS", 90)
    monkeypatch.setattr(lexical, "LEAF_DOCUMENTS", 4)
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", 5)
    rng = random.Random(6)
    words = ["Sand", "sand", "river-bed", "Übung", "übung", "x1", "the", "the", "the", *[f"w{i}" for i in range(40)]]
    docs = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(400)]
    docs += [*docs[:30], None, "", "...", "the\x7fthe\x00sand", "only here"]
    items = [" ".join(rng.choices(words, k=9)) for _ in range(12)] + [None, "missing words", "only"]
    docs, items = list(enumerate(docs)), list(enumerate(items))
    got = lexical.ranked_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
                                   spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == _expected(docs, items, 7)


def test_balls_hold_their_rows_and_save_work():
    rng = np.random.default_rng(1)
    topics = np.repeat(np.arange(16), 125)  # each topic has terms of its own
    terms = np.concatenate([t * 10 + rng.choice(10, 5, replace=False) for t in topics])
    rows = lexical.Rows(np.full(topics.size, 5), terms, rng.integers(1, 1_000_000, terms.size))
    tree = lexical.BallTree(rows, 160)
    item = np.zeros(160, np.int64)
    item[30:40] = 7000
    bounds = tree.bounds(item[None].astype(float))[0]
    leaves = [n for n, c in enumerate(tree.children) if c is None]
    assert sorted(tree.order.tolist()) == list(range(topics.size))
    assert all(tree.scores(n, item).max() <= bounds[n] for n in leaves)
    best = lexical.Best(10)
    opened = best.search(tree, tree.order, item, bounds)
    scores = rows.products(item)
    assert best.scores.tolist() == sorted(scores.tolist(), reverse=True)[:10] and opened < len(leaves) / 2


def test_odd_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "sand"), (2, "sand"), (2, "sand"), (1, "river")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "sand"), (1, "zebra"), (None, "river")], "item_id long, text string")
    got = lexical.ranked_documents(docs, items).collect()
    assert sorted([(r.item_id, r["rank"], r.doc_id) for r in got], key=str) == sorted([(1, 1, 2), (1, 2, 2), (1, 3, None), (None, 1, 1)], key=str)
    assert lexical.ranked_documents(docs.limit(0), items).collect() == []
    assert lexical.ranked_documents(docs, items.limit(0)).collect() == []
