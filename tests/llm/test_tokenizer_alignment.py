"""Alignment of two tokenizers, compared with a plain recomputation."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from martcraft.llm import alignment

# Made-up texts: copies, other scripts, control strings as plain text, long runs and blanks.
TEXTS = [None, "", " ", "one two three", "one two three", "The tokenizers disagree about disagreements.", "Größe 🙂🙂 naïve\n\n\tx  y",
         "<|endoftext|> and <s> are text", "a▁b", "日本語のテキスト日本語", "12345678901234567890", "a" * 900, "=-" * 200 + "xyz",
         " " * 5000 + "end", "x\x00y", "one " * 300]


def _expected(folder):
    a = Tokenizer.from_file(os.path.join(folder, alignment.VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    byte_of = {c: i for i, c in enumerate(_alphabet())}
    rows, pairs = {}, Counter()
    for doc, text in enumerate(TEXTS):
        rows[doc] = ([], [], [])
        if not text:
            continue
        first, second = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        octets = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in first]
        others = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in ((i, b.id_to_piece(i)) for i in second)]
        if not b"".join(octets) == b"".join(others) == (" " + text).encode():
            continue
        groups, at = defaultdict(lambda: ([], [])), [np.cumsum([len(o) for o in x]).tolist() for x in (octets, others)]
        shared = sorted(set(at[0]) & set(at[1]))
        for side, ids in enumerate((first, second)):
            for token, end in zip(ids, at[side], strict=True):
                groups[next(s for s in shared if s >= end)][side].append(token)
        links = [(x, y) for g in groups.values() for x in g[0] for y in g[1]]
        pairs.update(set(links))
        written = ";".join(",".join(map(str, groups[s][0])) + "|" + ",".join(map(str, groups[s][1])) for s in shared)
        rows[doc] = (first, second, links, len(shared), hashlib.sha256(written.encode()).hexdigest())
    most = defaultdict(int)
    for (x, _), n in pairs.items():
        most[x] = max(most[x], n)
    return {doc: (len(r[0]), len(r[1]), r[3], len(r[2]), sum(pairs[p] == most[p[0]] for p in r[2]), sum(pairs[p] for p in r[2]), r[4])
            if r[0] else (0, 0, 0, 0, 0, 0, "") for doc, r in rows.items()}


def _alphabet():
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@pytest.mark.parametrize("block_bytes", [1, 40, 1 << 20])
def test_alignment_equals_a_plain_recomputation(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string").repartition(3)
    got = alignment.align_tokenizers(docs, os.path.join(folder, alignment.VOCABULARY), os.path.join(folder, alignment.PIECES))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == _expected(folder)


def test_cuts_are_found_in_any_arrangement():
    rng = np.random.default_rng(4)
    for _ in range(50):
        sizes, a, b, at = [], [], [], 0
        for _ in range(rng.integers(1, 5)):
            end = at + int(rng.integers(1, 300))
            parts = [np.unique(np.r_[rng.integers(at + 1, end + 1, rng.integers(0, 80)), end]) for _ in range(2)]
            sizes.append(parts[0].size)
            a.append(parts[0])
            b.append(parts[1])
            at = end
        a, b = np.concatenate(a), np.concatenate(b)
        assert alignment.shared_cuts(a, b, np.array(sizes)).tolist() == np.flatnonzero(np.isin(a, b)).tolist()


def test_rows_without_ids_and_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, alignment.VOCABULARY), os.path.join(folder, alignment.PIECES)
    rows = [(None, "same words"), (None, "same words"), (1, "same words"), (1, None)]
    got = alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), *paths).collect()
    assert sorted((r.doc_id is None, r.n_links, r.count_sum) for r in got) == [(False, 0, 0), (False, 2, 6), (True, 2, 6), (True, 2, 6)]
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths).collect() == []
