"""Filter for URLs: path rules first, then a ratio of two character language models.

A rule is a host and a path, like ``example.com/en/``. It holds for the host and
its subdomains where the URL's path starts with the rule's; the longest rule wins.
URLs that no rule decides are judged by two variable-order Markov models of their
characters, one of the accepted and one of the rejected URLs. Each character's
probability mixes all context lengths, longer contexts weighing more the more often
they were seen (Witten-Bell smoothing). The difference of the two log-likelihoods
per character is compared with a threshold. It is calibrated on a fifth of the decided URLs,
chosen by a hash, which the models don't count, and lies in the middle of the best range.

Counts cover all n-grams of all decided URLs. They and the probabilities are stored
tables with one row for each distinct n-gram, which the URLs' own n-grams are joined
to, so the models can grow with the input.

Null URLs and those without ``://`` have an empty host and path, fit no rule, and are
judged by the models as they are. Without URLs of both kinds, what no rule decides is
allowed. Repeated URLs count each time.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from urbanair.llm.batches import chunks
from urbanair.llm.storage import table_store

# Longest n-gram: a character and the four before it.
MAX_GRAM = 5
# One part in so many of the decided URLs calibrates the threshold, and the models count the others.
CALIBRATION_PARTS = 5
# Scores are calibrated in steps of this width.
_STEP = 0.01
_SYMBOLS = 256
_RATIO_UNITS = 1 << 32
# URLs are spread in parts of this size, since each byte becomes a row.
_CHUNK_BYTES = 1 << 20


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def url_grams(urls: DataFrame) -> DataFrame:
    """row, accepted and gram for each character of each URL and for its end; ``urls`` has row, url and accepted.

    A gram is a number of ``MAX_GRAM`` bytes: the character, in the lowest byte, and those before it.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(batch["url"], _CHUNK_BYTES):
                framed = pc.binary_join_element_wise("\x02" * (MAX_GRAM - 1), part, "\x03", "").cast(pa.binary())
                lengths = pc.binary_length(framed).to_numpy().astype(np.int64)
                chars = np.frombuffer(b"".join(framed.to_pylist()), np.uint8).astype(np.int64)
                at = np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                ends = np.flatnonzero(at >= MAX_GRAM - 1)
                grams = sum(chars[ends - back] << (8 * back) for back in range(MAX_GRAM))
                of = pa.array(np.repeat(np.arange(first, first + len(part)), lengths - MAX_GRAM + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(of), batch["accepted"].take(of), pa.array(grams)], ["row", "accepted", "gram"])

    return urls.select("row", "url", "accepted").mapInArrow(spread, "row long, accepted boolean, gram long")


def count_grams(grams: DataFrame) -> DataFrame:
    """How often each gram stands in accepted (good) and in rejected URLs (bad); both are 0 if only in undecided ones."""
    return grams.groupBy("gram").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))


def gram_chances(counts: DataFrame) -> DataFrame:
    """Each gram's probability of its last character after those before it, in accepted (good) and rejected URLs (bad)."""
    chances = None
    for n in range(1, MAX_GRAM + 1):
        # No group and no key below has more than 256 rows: they differ in one character.
        of_n = counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1)).alias("gram")).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        same_context = Window.partitionBy(F.shiftright("gram", 8))
        of_n = of_n.select("gram", F.col("gram").bitwiseAND(F.lit((1 << 8 * (n - 1)) - 1)).alias("shorter"), *(
            F.struct(F.col(kind).alias("count"), F.sum(kind).over(same_context).alias("seen"),
                     F.count_if(F.col(kind) > 0).over(same_context).alias("kinds")).alias(kind) for kind in ("good", "bad")))
        if chances is None:
            of_n = of_n.withColumns({"good_shorter": F.lit(1 / _SYMBOLS), "bad_shorter": F.lit(1 / _SYMBOLS)})
        else:
            of_n = of_n.join(chances.select(F.col("gram").alias("shorter"), F.col("good").alias("good_shorter"),
                                            F.col("bad").alias("bad_shorter")), "shorter")
        chances = of_n.select("gram", *(
            F.when(F.col(kind)["kinds"] > 0, (F.col(kind)["count"] + F.col(kind)["kinds"] * F.col(f"{kind}_shorter"))
                   / (F.col(kind)["seen"] + F.col(kind)["kinds"])).otherwise(F.col(f"{kind}_shorter")).alias(kind) for kind in ("good", "bad")))
    return chances


def accepted_scores(urls: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """row and score of each URL: the mean log-likelihood difference per character; above 0 is likelier accepted.

    ``urls`` should be a stored table with a unique row, url and accepted, which is null for undecided URLs.
    """
    grams = url_grams(urls)
    # Whole numbers, so that a sum doesn't depend on the order of its parts.
    ratio = F.round((F.log("good") - F.log("bad")) * _RATIO_UNITS).cast("long").alias("ratio")
    ratios = store(gram_chances(store(count_grams(grams))).select("gram", ratio))
    return grams.select("row", "gram").join(ratios, "gram").groupBy("row").agg(
        (F.sum("ratio") / F.count("*") / _RATIO_UNITS).alias("score"))


def calibrate(scored: DataFrame) -> float | None:
    """The middle of the thresholds with the lowest mean error rate of both kinds; None without URLs of both kinds.

    ``scored`` has accepted and score.
    """
    steps = (scored.groupBy(F.floor(F.col("score") / _STEP).alias("step"))
             .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")).toArrow())
    order = np.argsort(steps["step"].to_numpy())
    step, good, bad = (steps[name].to_numpy()[order] for name in ("step", "good", "bad"))
    if not good.sum() or not bad.sum():
        return None
    lost = np.concatenate(([0], np.cumsum(good))) / good.sum()
    passed = 1 - np.concatenate(([0], np.cumsum(bad))) / bad.sum()
    errors = lost + passed
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    # A threshold before step i lies between the end of the step before it and its start.
    edges = np.concatenate((step[:1], step + 1)), np.concatenate((step, step[-1:] + 1))
    return float((edges[0][best[0]] + edges[1][best[-1]]) / 2 * _STEP)


def judge_urls(pages: DataFrame, allowed: Sequence[str], blocked: Sequence[str]) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and score of each page's url."""
    store = table_store(pages.sparkSession, "url-filter")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = (pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
              .withColumns({"host": host, "path": path})
              .withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allowed, *blocked])))
    by_rule = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*allowed))
    kept_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_PARTS)) == 0
    judged = store(judged.withColumns({"by_rule": by_rule, "kept_out": kept_out, "row": F.monotonically_increasing_id()}))
    learned = judged.select("row", "url", F.when(~F.col("kept_out"), F.col("by_rule")).alias("accepted"))
    judged = store(judged.join(accepted_scores(learned, store), "row").drop("row", "url"))
    decided = judged.filter("by_rule IS NOT NULL").select(F.col("by_rule").alias("accepted"), "score", "kept_out")
    threshold = calibrate(decided.filter("kept_out"))
    if threshold is None:  # too few URLs to keep any out
        threshold = calibrate(decided)
    passes = F.lit(True) if threshold is None else F.col("score") >= threshold
    return judged.select("page_id", "host", "path", "rule", F.when(F.coalesce("by_rule", passes), "allow").otherwise("block").alias("verdict"), "score")
