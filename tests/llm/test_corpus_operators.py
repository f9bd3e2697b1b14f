"""Every corpus operator on small texts, compared with plain recomputations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from martcraft.llm import mixing, passages, privacy, quality, sharding, simhash, suffixes
from martcraft.llm.blocks import Block, first_keys
from martcraft.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string"


def _corpus():
    """Made-up texts: copies, near copies, shared passages, blanks, nulls and long runs."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "of", "the", "Ünder", "x", "sign", "stone", "river,", "9"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=40))
    texts += [texts[0]] * 4 + [texts[1] + " end", None, "", " \t\n", "a" * 700, "ab " * 120, f"one {shared}", f"{shared}\ntwo",
                               f"{shared} {shared}", "é" * 130, "line one\nline one\nline two"]
    return [(i, t, (None, "en", "de")[i % 3], (None, "web", "web", "book")[i % 4]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The corpus with further columns whose names the operators use themselves."""
    clashing = ["size", "words", "bucket", "content", "spans", "measures", "kept", "shard", "taken", "fp", "part"]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).select("*", *[F.lit("own").alias(c) for c in clashing])


def _without_repeated_strings(rows):
    seen, expected = set(), {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        runs = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[doc] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return expected


def test_repeated_strings(docs, rows):
    got = {r[0]: tuple(r)[1:] for r in suffixes.remove_repeated_strings(docs).collect()}
    assert got == _without_repeated_strings(rows)


def test_surroundings_of_a_common_passage_are_dealt_to_small_groups(spark, monkeypatch):
    """Made-up texts share a passage; what stands around it differs, or agrees for some bytes."""
    monkeypatch.setattr(suffixes, "FRAGMENTS_AT_ONCE", 20)
    monkeypatch.setattr(suffixes, "BLOCKS_PER_SAMPLE", 1)
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=130))
    rows = [(i, "".join(rng.choices("xyz", k=20)) + passage + "".join(rng.choices("xyz", k=20))) for i in range(400)]
    found = []
    monkeypatch.setattr(suffixes, "crowded_anchors", lambda blocks, own=suffixes.crowded_anchors: found.append(own(blocks)) or found[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in suffixes.remove_repeated_strings(docs).collect()}
    assert got == _without_repeated_strings(rows)

    data = [text.encode() for _, text in rows]
    block = Block(0, np.arange(len(data)), np.array([len(d) for d in data]), zstandard.compress(b"".join(data)))
    answer = np.ones(first_keys(suffixes.Octets(block), [suffixes.PROBE, suffixes.LENGTH])[0].size, bool).tobytes()

    def largest(crowded):
        keys, _ = suffixes.described(block, suffixes.fragments(block, [answer], crowded))
        return np.unique(keys, return_counts=True)[1].max()

    assert largest(suffixes.NOT_CROWDED) > 300
    assert largest(found[0]) < 60


@pytest.mark.parametrize("window", [3, 13, 30])
def test_repeated_passages(docs, rows, window):
    first, expected = {}, {}
    split = {doc: (text or "").split() for doc, text, *_ in rows}
    for doc, words in split.items():
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc)
    for doc, words in split.items():
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in passages.remove_repeated_passages(docs, window).collect()}
    assert got == expected


def test_suffix_arrays():
    rng = random.Random(3)
    for _ in range(400):
        text = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 30))]
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_near_duplicate_groups(docs, rows):
    codes = np.array([simhash.fingerprint(t) for _, t, *_ in rows], np.uint64)
    group = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if int(codes[i] ^ codes[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{int(c):016x}", g) for i, (c, g) in enumerate(zip(codes, group, strict=True))}


def test_close_fingerprints_meet_across_a_chain(spark):
    """Each fingerprint is four bits from the next, the ends are far apart."""
    chain = [sum(15 << (4 * k) for k in range(i)) for i in range(12)]
    signed = [c - (1 << 64) if c >> 63 else c for c in chain]
    prints = spark.createDataFrame(list(zip(signed, range(12), strict=True)), "fp long, doc_id long")
    got = connected_components(simhash.fingerprint_links(prints)).collect()
    assert {(r.a, r.component) for r in got} == {(i, 0) for i in range(1, 12)}


def test_quality_measures(docs, rows):
    got = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        words = (text or "").split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_quality_thresholds_follow_their_source(spark):
    """A tenth of the made-up prose is symbols; a source of formulas has as many as usual there."""
    rng = random.Random(1)
    def text(share):
        return " ".join("#$%" if rng.random() < share else f"w{rng.randint(0, 10**6)}" for _ in range(60))
    made = [(i, text(0.4 if i < 10 else 0.0), "en", "prose") for i in range(100)]
    made += [(100 + i, text(0.4), "en", "formulas") for i in range(100)]
    kept = {r.doc_id for r in quality.kept_documents(spark.createDataFrame(made, SCHEMA)).collect()}
    assert kept == set(range(10, 200))


def test_mixture_meets_targets(docs, rows):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    again = {r.doc_id: r.taken for r in mixing.mix(docs.repartition(5), bucket_rows=4096).collect()}
    assert again == {r.doc_id: r.taken for r in got}
    sources = {doc: source for doc, _, _, source in rows}
    total = sum(r.size for r in got)
    assert abs(sum({sources[r.doc_id]: r.target for r in got}.values()) - 1.5 * total) < 1e-6
    for source in set(sources.values()):
        own = [r for r in got if sources[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)


def test_mixture_over_a_tree_of_buckets(docs):
    got = mixing.mix(docs, bucket_rows=2).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in got)


def test_mixed_documents_hold_the_taken_words(docs):
    want = {r.doc_id: r.taken for r in mixing.mix(docs).collect() if r.taken}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = Counter()
    for r in mixed.collect():
        counts[r.doc_id] += len(r.text.split())
    assert counts == want


def test_shards(docs, rows):
    got = {r.doc_id: r for r in sharding.shard(docs, shards=2).collect()}
    assert len(got) == len(rows)
    for shard in (0, 1):
        own = [r for r in got.values() if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
    sizes = [sum(r["size"] for r in got.values() if r.shard == s) for s in (0, 1)]
    assert abs(sizes[0] - sizes[1]) < 0.02 * sum(sizes)


def test_a_dominant_text_is_divided_between_shards(spark):
    rows = [(i, "same text" if i < 60 else f"text {i}", "en", "web") for i in range(100)]
    sizes = Counter()
    for r in sharding.shard(spark.createDataFrame(rows, SCHEMA), shards=4).collect():
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) < 0.2 * sum(sizes.values()) / 4


# The personal data below is made up for these tests.
PRIVATE = [
    (0, "write to jo.doe@mail.example.com or +1 (212) 555-0100 now"),
    (1, "a@b.c_d@e.f x@y a@b@c.d 1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255"),
    (2, "pay 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111 5500000000000004 🙂 q@r.st"),
    (3, None), (4, ""), (5, "1" * 2000 + "."), (6, "+1+44 20 7946 0958 +12"),
]


def test_personal_data_patterns(spark):
    def digits(text):
        return re.sub(r"\D", "", text)

    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    got = {r.doc_id: [tuple(s) for s in r.spans]
           for r in privacy.private_spans(spark.createDataFrame(PRIVATE, "doc_id long, text string")).collect()}
    assert got == {doc: [(n, *m.span()) for n, (p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m[0])]
                   for doc, text in PRIVATE}


def test_revealing_terms_are_removed_near_their_value(spark):
    """Only the made-up nickname never occurs without the address."""
    rows = [(i, f"note {i} about Zorblatt and jo@mail.example then more") for i in range(5)]
    rows += [(10 + i, f"note {i} about weather and then more") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in privacy.sanitized_documents(docs).collect()}
    assert cleaned[0] == "note 0 about [TERM] and [EMAIL] then more"
    assert cleaned[12] == "note 2 about weather and then more"


def test_revealing_terms_are_removed_wherever_they_stand(spark):
    """The made-up nickname stands far from the address, and in a text without it."""
    far = "plain words " * 20
    rows = [(i, f"{i} jo@mail.example {far}Zorblatt {far}") for i in range(5)] + [(5, f"{far}as zorblatt said")]
    rows += [(10 + i, f"{i} {far}as said") for i in range(50)]
    cleaned = {r.doc_id: r.text for r in privacy.sanitized_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned[0] == f"0 [EMAIL] {far}[TERM] {far}"
    assert cleaned[5] == f"{far}as [TERM] said"
    assert cleaned[10] == f"0 {far}as said"


def test_revealing_terms_can_be_short_and_begin_or_end_a_text(spark):
    """Both names are made up."""
    rows = [(i, f"Qü <jo@mail.example> wrote note {i} to Zorblatt") for i in range(5)]
    rows += [(10 + i, f"he wrote note {i} to me") for i in range(50)]
    cleaned = {r.doc_id: r.text for r in privacy.sanitized_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned[0] == "[TERM] <[EMAIL]> wrote note 0 to [TERM]"
    assert cleaned[10] == "he wrote note 0 to me"


@pytest.mark.parametrize("operator", [quality.kept_documents, privacy.sanitized_documents])
def test_filtered_documents_keep_their_columns(docs, rows, operator):
    """No text here holds personal data, so texts stay as they are."""
    result = operator(docs)
    assert result.columns == docs.columns
    texts = {doc: text for doc, text, *_ in rows}
    assert all(r.text == texts[r.doc_id] and r["size"] == "own" for r in result.collect())


@pytest.mark.parametrize("operator", [
    suffixes.remove_repeated_strings, passages.remove_repeated_passages, simhash.near_duplicate_groups,
    quality.quality_verdicts, quality.kept_documents, mixing.mix, mixing.mixed_documents, sharding.shard,
    privacy.private_spans, privacy.sanitized_documents])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
