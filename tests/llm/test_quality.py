"""Quality counts against plain Python, and the cascade against all rules at once."""

from __future__ import annotations

import re
from collections import Counter

from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from urbanair.llm import quality

TEXTS = [*ODD_TEXTS, "a b c d e f g h " * 4, "one two three four five six seven eight nine ten. " * 3 + "end",
         "same line\nother\nsame line\n\n\n \nsame line ", " ".join(f"w{n}" for n in range(40)) + " w3 w4 w5 w6 w7 w8 w9 w10 w11 tail",
         " ".join(f"w{n}#$" for n in range(40)), "CAPITALS AND MORE OF THEM " + " ".join(f"W{n}X" for n in range(30)),
         " ".join(f"plain{'abcdefghij'[n % 10]}{'klmnopqrst'[n // 10]}" for n in range(60))]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, window in enumerate(windows) if often[window] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_and_verdicts(documents):
    found = {row["doc_id"]: row for row in quality.judge_documents(documents(TEXTS)).collect()}
    rejected = {row["doc_id"] for row in quality.count_texts(documents(TEXTS)).filter(" OR ".join(f"({r})" for r in quality.RULES.values())).collect()}
    for number, text in enumerate(TEXTS):
        row = found[number]
        counts = plain(text)
        assert tuple(row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts, text
        assert row["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert row["kept"] == (not row["base_failed"] and number not in rejected)
    assert found[len(TEXTS) - 1]["kept"] and not found[len(TEXTS) - 2]["kept"] and not found[len(TEXTS) - 3]["kept"]


def test_rules_that_reject_more_in_less_time_come_first(spark, documents):
    rules = {"slow": "length(regexp_replace(sha2(repeat(text, 50), 512), '[0-9]+', 'x')) < 0", "fast": "n_words < 1000000"}
    assert quality.order_rules(spark, documents(["some text"] * 50), rules) == ["fast", "slow"]
    assert quality.judge_documents(documents([])).collect() == []


def test_all_work_stays_in_the_jvm(documents):
    plan = quality.judge_documents(documents(TEXTS).withColumn("n_words", F.lit("clash")))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|MapInArrow", plan)
