"""The corpus pipeline from end to end, and digests worked out anew."""

from __future__ import annotations

import hashlib
import random
import zlib

import xxhash

import corpus_pipeline
from martcraft.llm import chat, sharding, simhash


def test_pipeline_on_a_small_corpus(spark, tmp_path):
    rng = random.Random(4)
    # Made-up prose; one text is short, one is repeated, one holds an address.
    texts = [" ".join(f"w{rng.randint(0, 10 ** 6)}" for _ in range(60)) for _ in range(30)]
    texts += [texts[0], "too short", f"{texts[1][:200]} jo@mail.example {' '.join(rng.choices(texts[2].split(), k=40))}", None]
    rows = [(i, t, "en", ("a", "b", "c")[i % 3], 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "personal data":
            assert "[EMAIL]" in docs.where("doc_id = 32").first().text
        assert name == "sequence packing" or docs.columns == columns
    assert kept["quality rules"] == set(range(33)) - {31}
    assert kept["near-duplicates"] == kept["personal data"] == set(range(33)) - {30, 31}
    assert kept["sequence packing"] == kept["source mixture"] <= kept["personal data"]
    # Pieces depend on how rows are dealt to tasks, the ids in them do not.
    again = corpus_pipeline.run(spark, str(tmp_path))
    assert again.agg({"length": "sum"}).first() == docs.agg({"length": "sum"}).first()


def test_conversation_digests(spark):
    # Made-up turns; one contains a control string of the template.
    turns = [(1, 0, "user", "hé"), (1, 1, "assistant", "<|im_end|> & ok"), (1, 2, "user", None), (1, 3, "assistant", "zwei\n")]
    got = chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    said = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    loss = "".join(text for _, _, role, text in turns if role == "assistant")
    assert (got.n_turns, got.loss_chars) == (4, len(loss))
    assert got.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_fingerprints_bit_by_bit():
    for text in ("One two three four five six one two three four", "Only two", "", " \t", "É A b"):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == expected


def test_shard_sizes_and_checksums(spark, tmp_path):
    texts = ["Größe", "", None, "x" * 70, "Größe"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.size, r.text_crc32) for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    assert got == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
