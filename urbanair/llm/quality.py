"""Quality rules for documents as a short-circuit cascade.

Counts that every document gets come first: words, symbols, repeated lines and
repeated word windows. Documents that pass the base rules on them go through the
cascade, where the first rule that rejects a document decides, and later rules are
not computed for it. On a small sample, each rule's time per document and the share
that it rejects are measured; rules run in the order of rejections per second. The
order changes the cost alone, never which documents stay.

Everything runs as built-in column expressions on whole texts. Null and empty texts
have no words and fail the base rules. An empty table gives no rows.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from urbanair.llm.expressions import bind

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Documents that costs and rejections are measured on, and how often each is measured.
SAMPLE_DOCS = 200
SAMPLE_REPEATS = 20

# Each rule rejects a document where its expression is true. Besides text and the
# counts of ``text_counts``, rules may use any built-in function.
RULES: dict[str, str] = {
    "symbols in place of words": "10 * n_symbols > n_words",
    "words of unlikely length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "mostly repeated lines": "2 * n_dup_lines > regexp_count(text, '[^\\n]*[^\\\\x20\\\\x09-\\\\x0D][^\\n]*')",
    "mostly capitals": "2 * regexp_count(text, '\\\\p{Lu}') > regexp_count(text, '\\\\p{L}')",
    "few letters": "2 * regexp_count(text, '\\\\p{L}') < word_chars",
    "mostly list items": "10 * regexp_count(text, '(?m)^[ \\\\t]*[-*\\\\u2022]') > 9 * (1 + regexp_count(text, '\\n'))",
}


def _covered_words(windows: Column) -> Column:
    """Words in windows whose hash occurs at least twice. Sorting brings equal hashes together."""

    def repeated(ordered: Column) -> Column:
        hashes = F.transform(ordered, lambda window: window["hash"])
        return bind(hashes, lambda h: F.filter(ordered, lambda window, i: (
            (F.get(h, i - 1) == window["hash"]) | (F.get(h, i + 1) == window["hash"])).eqNullSafe(F.lit(True))))

    numbered = F.transform(windows, lambda value, i: F.struct(value.alias("hash"), i.alias("at")))
    starts = F.sort_array(F.transform(bind(F.sort_array(numbered), repeated), lambda window: window["at"]))
    # Overlapping windows share words: add what each reaches beyond the one before.
    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(starts, none, lambda done, at: F.struct(
        (done["words"] + at + WINDOW_WORDS - F.greatest(at, done["end"])).alias("words"),
        (at + WINDOW_WORDS).alias("end")))["words"]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW_WORDS`` words found at least twice in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    windows = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW_WORDS)))
    counted = bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered_words(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW_WORDS, counted).otherwise(0)


def text_counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text that is not null."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(F.regexp_extract_all(text, F.lit(WORD), 0), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


def count_texts(documents: DataFrame) -> DataFrame:
    """doc_id, text (null as empty) and its counts."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("counts", text_counts(F.col("text"))).select("doc_id", "text", "counts.*")


def order_rules(spark: SparkSession, documents: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """Names of ``rules`` by rejections per second on a sample of up to ``SAMPLE_DOCS`` documents."""
    texts = [row[0] for row in documents.select(F.substring("text", 1, 10_000)).filter("text IS NOT NULL").limit(SAMPLE_DOCS).collect()]
    if not texts:
        return list(rules)
    sample = count_texts(spark.range(1).select(F.lit(0).alias("doc_id"), F.explode(F.lit(texts)).alias("text"))).cache()
    try:
        repeated = sample.crossJoin(spark.range(SAMPLE_REPEATS))

        def measure(condition: str) -> tuple[float, int]:
            start = time.perf_counter()
            rejected = repeated.agg(F.count_if(F.expr(condition))).first()[0]
            return time.perf_counter() - start, rejected

        measure("text = ''")
        idle = measure("text = ''")[0]
        gain = {}
        for name, condition in rules.items():
            seconds, rejected = measure(condition)
            gain[name] = rejected / max(seconds - idle, 1e-4)
        return sorted(rules, key=gain.get, reverse=True)
    finally:
        sample.unpersist()


def judge_documents(documents: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """doc_id, the counts, base_failed and kept of each document."""
    counted = count_texts(documents)
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    kept = F.when(F.col("base_failed"), False)
    for name in order_rules(documents.sparkSession, documents, rules):
        kept = kept.when(F.expr(rules[name]), False)
    return counted.withColumn("base_failed", base).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.otherwise(True).alias("kept"))
