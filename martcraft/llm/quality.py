"""Quality rules whose thresholds follow the data.

Three shares are measured per document: symbol characters, repeated lines and words in
repeated passages.  Their distribution is kept per language and source in quantile
sketches: counts over logarithmic buckets, which merge by addition and so come out the
same under any partitioning.  A document is rejected when a share lies far outside the
usual range of its own language and source; the thresholds are joined to the documents.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martcraft.llm.arrays import bind
from martcraft.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
#: Least spread of each share, so that a source without any variation keeps slight outliers.
LEAST_SPREAD = {"symbol_share": 0.015, "dup_line_share": 0.12, "repeat_share": 0.08}
#: A threshold lies this many spreads above the upper quartile.
REACH = 3.0
#: Relative width of a sketch's buckets, and the share below which all values count as none.
BUCKET_GROWTH, LEAST_SHARE = 1.02, 1e-4
#: A language's own limit counts as much as so many documents of a source, so that small
#: sources are judged mostly by their language and large ones by themselves.
LANGUAGE_WEIGHT = 10


def _count_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words covered by windows that occur at least twice in ``words``, the first included."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW_WORDS - 1)),
                           lambda i: F.xxhash64(*[hashes[i - 1 + k] for k in range(WINDOW_WORDS)]))

    def covered(order: Column) -> Column:
        twins = F.filter(order, lambda w, k: (F.get(order, k - 1)["h"] == w["h"]).eqNullSafe(F.lit(True))
                         | (F.get(order, k + 1)["h"] == w["h"]).eqNullSafe(F.lit(True)))
        starts = F.array_sort(F.transform(twins, lambda w: w["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, start, lambda a, i: F.struct(
            (a["n"] + i + WINDOW_WORDS - F.greatest(a["end"], i)).alias("n"),
            (i + WINDOW_WORDS).alias("end")))["n"]

    def counted(hashed: Column) -> Column:
        places = F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), 0) \
            .otherwise(bind(F.sort_array(places), covered))

    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(
        bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: bind(windows(hashes), counted)))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with one column ``measures``, a struct of counts and shares of its text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def of(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _count_without(text, WHITE_SPACE).cast("long").alias("word_chars"),
            (F.length(text) - _count_without(text, SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))

    parts = F.struct(
        F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.rtrim(F.translate(x, WHITE_SPACE, " ")) != "").alias("lines"))
    return docs.withColumn("measures", bind(parts, of))


def _shares(measures: Column) -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return measures[part] / F.greatest(measures[whole], F.lit(1))

    return {"symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words")}


def thresholds(rows: DataFrame) -> DataFrame:
    """Upper limit of each share per language and source, from rows with ``measures``."""
    shares = F.array(*[F.struct(F.lit(name).alias("rule"), value.alias("share"))
                       for name, value in _shares(F.col("measures")).items()])
    bucket = F.when(F.col("s.share") > LEAST_SHARE,
                    F.ceil(F.log(F.col("s.share") / LEAST_SHARE) / F.log(F.lit(BUCKET_GROWTH)))).otherwise(0)
    sketch = rows.select("lang", "source", F.explode(shares).alias("s")) \
        .groupBy("lang", "source", F.col("s.rule").alias("rule"), bucket.alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("n"))
    sketch = stored(sketch)

    def limits(counts: DataFrame, keys: list[str]) -> DataFrame:
        group = Window.partitionBy(*keys, "rule")
        rank = F.sum("n").over(group.orderBy("bucket")) / F.sum("n").over(group)
        value = F.when(F.col("bucket") == 0, 0.0).otherwise(F.pow(F.lit(BUCKET_GROWTH), F.col("bucket")) * LEAST_SHARE)
        spread = F.element_at(F.create_map(*[F.lit(x) for kv in LEAST_SPREAD.items() for x in kv]), F.col("rule"))
        quartiles = counts.select(*keys, "rule", "n", rank.alias("rank"), value.alias("value")) \
            .groupBy(*keys, "rule").agg(
                F.sum("n").alias("documents"), F.min(F.when(F.col("rank") >= 0.25, F.col("value"))).alias("low"),
                F.min(F.when(F.col("rank") >= 0.75, F.col("value"))).alias("high"))
        limit = F.col("high") + F.greatest(F.col("high") - F.col("low"), spread) * REACH
        return quartiles.select(*keys, "rule", "documents", limit.alias("limit"))

    merged = sketch.groupBy("lang", "rule", "bucket").agg(F.sum("n").alias("n"))
    language = limits(merged, ["lang"]).select(F.col("lang").alias("l"), F.col("rule").alias("r"), F.col("limit").alias("wide"))
    own = limits(sketch, ["lang", "source"])
    chosen = own.join(language, own.lang.eqNullSafe(language.l) & (own.rule == language.r)) \
        .withColumn("limit", (F.col("limit") * F.col("documents") + F.col("wide") * LANGUAGE_WEIGHT)
                    / (F.col("documents") + LANGUAGE_WEIGHT))
    return chosen.groupBy(F.col("lang").alias("for_lang"), F.col("source").alias("for_source")).agg(
        *[F.max(F.when(F.col("rule") == rule, F.col("limit"))).alias(f"most_{rule}") for rule in LEAST_SPREAD])


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` with ``base_failed`` and ``kept``; ``limits`` comes from :func:`thresholds`.

    The base rule rejects texts of fewer than 20 words and texts of which over 30 % of the
    words stand in repeated passages; it holds everywhere and thresholds only add to it.
    """
    m = F.col("measures")
    failed = (m["n_words"] < 20) | (m["n_repeat_words"] * 100 > m["n_words"] * 30)
    usual = F.lit(True)
    for rule, share in _shares(m).items():
        usual = usual & (share <= F.col(f"most_{rule}"))
    return rows.join(limits, rows["lang"].eqNullSafe(limits["for_lang"]) & rows["source"].eqNullSafe(limits["for_source"]),
                     "left").withColumn("base_failed", failed) \
        .withColumn("kept", ~failed & F.coalesce(usual, F.lit(True)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, base_failed and kept for every document.

    ``docs`` has doc_id, text, lang and source.  A null or blank text has no words and fails
    the base rule; documents without language or source form groups of their own.
    """
    rows = stored(measured(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    return judged(rows, thresholds(rows)).select(
        "doc_id", *[F.col(f"measures.{c}").alias(c) for c in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their columns unchanged."""
    held = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang", "source")
    # Measuring a text costs far more than writing it, so it happens once.
    rows = stored(measured(held).drop("text"))
    return judged(rows, thresholds(rows)).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every row of the ``documents`` table in ``folder``."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
