"""Operators on rows whose ids are missing or repeated: no row is lost, multiplied or mixed up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martcraft.llm import chat, mixing, passages, privacy, quality, search, sharding, simhash, suffixes

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts; 30 is a repeated row, 32 names two texts, three rows have no id."""
    rng = random.Random(3)

    def text(words):
        return " ".join(f"word{rng.randint(0, 400)}" for _ in range(words))

    a, b = text(60), text(60)
    return [*[(i, text(50), "en", "web") for i in range(12)], (30, a, "en", "web"), (30, a, "en", "web"),
            (31, a, "en", None), (32, b, None, "web"), (32, text(40), "en", "web"), (None, b, "en", "web"),
            (None, text(45) + " jo@mail.example", "en", "web"), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("operator", [
    suffixes.remove_repeated_strings, passages.remove_repeated_passages, simhash.near_duplicate_groups,
    quality.quality_verdicts, mixing.mix, sharding.shard, privacy.private_spans, privacy.sanitized_documents])
def test_one_result_per_row(docs, rows, operator):
    assert Counter(r.doc_id for r in operator(docs).collect()) == Counter(r[0] for r in rows)


@pytest.mark.parametrize("partitions", [1, 4])
def test_strings_at_equal_places_of_one_id_both_stay(spark, rows, partitions):
    last = 1 << 62
    first: dict[bytes, tuple] = {}
    texts = [(last if doc is None else doc, (text or "").encode()) for doc, text, *_ in rows]
    for doc, data in texts:
        for i in range(len(data) - 99):
            first[data[i:i + 100]] = min(first.get(data[i:i + 100], (last, last)), (doc, i))
    expected = []
    for doc, data in texts:
        gone = {k for i in range(len(data) - 99) if first[data[i:i + 100]] < (doc, i) for k in range(i, i + 100)}
        expected.append((doc, len(data), len(gone)))
    got = suffixes.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(partitions)).collect()
    assert sorted((last if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed) for r in got) == sorted(expected)


def test_one_row_of_each_group_stays(docs, rows):
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = kept.collect()
    assert Counter(r.text for r in got) == Counter({r[1] for r in rows})
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == [*range(12), 30, 32, 32]


def test_personal_data_goes_without_an_id(docs):
    texts = [r.text or "" for r in privacy.sanitized_documents(docs).collect()]
    assert not any("jo@mail.example" in t for t in texts) and sum("[EMAIL]" in t for t in texts) == 1


def test_mixture_repeats_each_row_by_its_own_share(docs):
    taken = mixing.mix(docs).agg(F.sum("taken")).first()[0]
    assert sum(len(r.text.split()) for r in mixing.mixed_documents(docs).collect()) == taken


def test_search_with_repeated_and_missing_ids(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [3.0, 3.0])]
    got = search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 65536), (0, 2, 1, 65536)]


def test_repeated_messages_count_once(spark):
    """Made-up thread of 20 replies, each delivered three times, and a message without a tree."""
    rows = [(1, i, i - 1 if i else None, 1.0, "user", f"t{i}") for i in range(20)] * 3 + [(None, 1, None, None, "user", "x")]
    messages = spark.createDataFrame(rows, "tree long, id int, parent int, score double, role string, text string")
    got = {r.tree: [t.text for t in r.turns] for r in chat.format_conversations(messages).select(
        "tree", chat.parsed_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {1: [f"t{i}" for i in range(20)], None: ["x"]}
