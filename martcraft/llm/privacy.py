"""Removal of personal data, and of the terms that give it away.

Patterns find mail addresses, IP addresses, payment cards and phone numbers.  Removing
them is not enough where the words around them point to the same person: a term that
hardly ever occurs without a protected value carries nearly all of its information.  The
share is estimated from the corpus, as the pointwise mutual information of term and value
over the information of the value alone, and terms above a disclosure threshold are
removed too, wherever they stand in any text.  Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.arrays import bind, scanned, stretches
from martcraft.llm.rows import numbered
from martcraft.session import stored

#: Patterns by kind, in the order of the result.  Runs are matched as a whole, from where
#: they begin or the last match ended, so that long runs cost one attempt.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
#: Without these characters a text has no match; looking for them first is cheap.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
WORD = r"\p{L}[\p{L}\p{M}]*+"
#: A term is removed if it carries this share of a value's information, as seen in at least
#: so many documents.  In fewer, a name looks like any other rare word of the same text.
DISCLOSED_SHARE, LEAST_DOCUMENTS = 0.9, 3
SPANS = "array<struct<start:int,end:int,value:string>>"
KEPT = "array<struct<start:int,end:int,mark:string>>"


def _laid_out(text: Column, pattern: str, chosen: Callable[[Column], Column]) -> Column:
    """Matches of ``pattern`` whose value is ``chosen``, as (start, end, value); code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.transform(F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("value")),
                        lambda p: F.struct(p["gap"].alias("gap"), p["value"].alias("value")))

    def end(at: Column, part: Column) -> Column:
        return at + F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0))

    def span(at: Column, part: Column) -> Column:
        own = F.struct((at + F.length(part["gap"])).alias("start"), end(at, part).alias("end"), part["value"].alias("value"))
        return F.when(part["value"].isNotNull() & chosen(part["value"]), F.array(own)).otherwise(F.array().cast(SPANS))

    return F.when(F.size(found) == 0, F.array().cast(SPANS)).otherwise(scanned(parts, SPANS, end, span))


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as (start, end, value); code points, end exclusive."""
    return _laid_out(text, pattern, lambda value: F.lit(True))


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        def small(part: Column) -> Column:
            digits = F.ltrim(part, F.lit("0"))
            return (F.length(digits) < 3) | ((F.length(digits) == 3) & (digits <= "255"))
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return F.call_function("luhn_check", F.translate(value, " -", ""))
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(9, 15)
    return F.lit(True)


def _spans_of(text: Column, number: int, kind: str) -> Column:
    found = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    spans = F.transform(found, lambda m: F.struct(
        F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lower(m["value"]).alias("value")))
    if kind not in SIGNS:
        return spans
    none = F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>")
    return F.when(F.contains(text, F.lit(SIGNS[kind])), spans).otherwise(none)


def personal_spans(text: Column) -> Column:
    """Spans of personal data as (kind, start, end, value), kinds in order of PATTERNS."""
    return F.concat(*[_spans_of(text, number, kind) for number, kind in enumerate(PATTERNS)])


def _term(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _terms(text: Column) -> Column:
    """The distinct terms of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), _term))


def _places(text: Column, terms: Column) -> Column:
    """Where words of ``text`` are among ``terms``, as (start, end, value)."""
    return _laid_out(text, WORD, lambda word: F.array_contains(terms, _term(word)))


def revealing_terms(private: DataFrame, texts: DataFrame) -> DataFrame:
    """The terms that give a protected value away.

    ``private`` has the distinct values and terms of each document with a protected value,
    ``texts`` the column text of all documents, over which a term's frequency is counted.
    """
    values = private.select(F.explode("values").alias("value"), "terms")
    together = values.select("value", F.explode("terms").alias("term")).groupBy("value", "term") \
        .agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= LEAST_DOCUMENTS)
    value_counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
    term_counts = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term") \
        .agg(F.count(F.lit(1)).alias("with_term"))
    total = texts.count()
    shared = F.log(F.col("both") * F.lit(float(total)) / F.col("with_term") / F.col("with_value"))
    alone = F.log(F.lit(float(total)) / F.col("with_value"))
    return together.join(value_counts, "value").join(term_counts, "term") \
        .where((alone > 0) & (shared >= alone * DISCLOSED_SHARE)).select("term").distinct()


def private_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document; spans are (kind, start, end), kinds as in KINDS.

    ``docs`` has doc_id, which may be missing or repeated, and text.  Null and empty texts
    have no spans.  Spans of different kinds may overlap; added terms never replace those
    found by patterns.
    """
    rows = numbered(docs.select("doc_id", "text"))
    return _row_spans(rows.select("row_id", "row.doc_id", "row.text")).select("doc_id", "spans")


def _row_spans(docs: DataFrame) -> DataFrame:
    """(row_id, doc_id, spans) from stored rows (row_id, doc_id, text)."""
    docs = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    found = stored(docs.withColumn("base", personal_spans(F.col("text"))).select(
        "row_id", "doc_id", "base", F.when(F.size("base") > 0, _terms(F.col("text"))).alias("terms")))
    private = found.where(F.size("base") > 0).select(
        F.array_distinct(F.transform("base", lambda s: s["value"])).alias("values"), "terms")
    revealing = stored(revealing_terms(private, docs))
    revealed = stored(docs.select("row_id", F.explode(_terms(F.col("text"))).alias("term")).join(revealing, "term", "left_semi")
                      .groupBy("row_id").agg(F.collect_list("term").alias("revealed")))
    places = docs.join(revealed, "row_id").select("row_id", _places(F.col("text"), F.col("revealed")).alias("places"))
    outside = F.filter("places", lambda p: ~F.exists("base", lambda s: (s["start"] <= p["start"]) & (p["end"] <= s["end"])))
    added = F.transform(outside, lambda p: F.struct(F.lit(len(PATTERNS)).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    plain = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return found.join(places, "row_id", "left").select("row_id", "doc_id", F.concat(plain, F.coalesce(added, none)).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def sanitized_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each private span of the text replaced by its kind in brackets.

    Of overlapping spans the union is replaced, under the name of the first.
    """
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    rows = numbered(docs)
    spans = _row_spans(rows.select("row_id", "row.doc_id", "row.text")).where(F.size("spans") > 0)
    rows = rows.withColumn("text", F.col("row.text")).join(spans.select("row_id", "spans"), "row_id", "left")

    order = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def kept(at: Column, span: Column) -> Column:
        """What stays in front of a span, and the mark in its place; inside an earlier span neither."""
        own = F.struct(at.alias("start"), span["start"].alias("end"), names[span["kind"]].alias("mark"))
        return F.when((span["start"] >= at) & (span["end"] > at), F.array(own)).otherwise(F.array().cast(KEPT))

    def rewritten(part: Column) -> Column:
        first = part[0]["start"]  # positions are counted from here, not from the start of a long text
        return bind(F.substr("text", first + 1, F.element_at(part, -1)["end"] - first), lambda own: F.array_join(F.transform(
            part, lambda p: F.concat(F.substr(own, p["start"] - first + 1, p["end"] - p["start"]), p["mark"])), ""))

    pieces = scanned(order, KEPT, lambda at, span: F.greatest(at, span["end"]), kept)
    written = F.array_join(F.transform(stretches(pieces), rewritten), "")
    rest = F.substr("text", F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length("text"))
    cleaned = F.concat(written, rest)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(cleaned)
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"row.{c}") for c in docs.columns])


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every row of the ``documents`` table in ``folder``."""
    def of_kind(test) -> Column:
        return F.filter("spans", lambda s: test(s["kind"]))

    counts = [F.size(of_kind(lambda k, n=n: k == n)).cast("long").alias(f"n_{kind}") for n, kind in enumerate(PATTERNS)]
    return private_spans(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", *counts, F.sha2(_listed(of_kind(lambda k: k < len(PATTERNS))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
