"""URL rules against plain Python, and the language models on made-up hosts."""

from __future__ import annotations

import math
import re

import numpy as np

from urbanair.llm import url_filter

ALLOWED, BLOCKED = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/"]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [rule for rule in ALLOWED + BLOCKED
            if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith(rule[rule.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_models(spark):
    urls = [None, "", "no scheme/com/", "http://com/", "HTTP://WWW.Example.COM/en/a?x=://b", "http://example.com/en", "http://example.com/en/1#a",
            "http://xcom/", "http://a.b.net/es/?q", "http://a.net/ES/", "://com/", "http://ÄÖ.com/ü\n/x", "http://u@example.com:80/en/", "http://example.com?/en/"]
    urls += [f"http://good{n}.shop.com/item" for n in range(50)] + [f"http://casino{n}.bets.net/es/win" for n in range(50)]
    urls += ["http://good99.shop.org/item", "http://casino99.bets.org/es/win"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row["page_id"]: row for row in url_filter.judge_urls(rows, ALLOWED, BLOCKED).collect()}
    for number, url in enumerate(urls):
        row = found[number]
        assert (row["host"], row["path"], row["rule"]) == plain(url)
        if row["rule"]:
            assert row["verdict"] == ("allow" if row["rule"] in ALLOWED else "block")
    assert [found[len(urls) - k]["verdict"] for k in (2, 1)] == ["allow", "block"]


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "http://a.org/"), (2, None), (None, "x")], "page_id long, url string")
    assert {row["verdict"] for row in url_filter.judge_urls(rows, ALLOWED, BLOCKED).collect()} == {"allow"}
    assert url_filter.judge_urls(rows.limit(0), ALLOWED, BLOCKED).collect() == []


def plain_chance(urls, before, char):
    """Witten-Bell mixture of all context lengths, by counting in plain Python."""
    chance = 1 / 256
    for n in range(5):
        context = before[len(before) - n:]
        after = [url[at] for url in urls for at in range(4, len(url)) if url[at - n: at] == context]
        if after:
            chance = (after.count(char) + len(set(after)) * chance) / (len(after) + len(set(after)))
    return chance


def test_scores_match_plain_counting_of_all_grams(spark, store):
    urls = [("abcab", True), ("abd", True), ("xyz", False), ("abcxyé", None), ("", None), ("abd", False)]
    table = store(spark.createDataFrame([(n, *url) for n, url in enumerate(urls)], "row long, url string, accepted boolean"))
    found = {row["row"]: row["score"] for row in url_filter.accepted_scores(table, store).collect()}
    framed = [b"\2\2\2\2" + url.encode() + b"\3" for url, _ in urls]
    good, bad = ([text for text, (_, accepted) in zip(framed, urls) if accepted is kind] for kind in (True, False))
    for number, text in enumerate(framed):
        parts = [math.log(plain_chance(good, text[at - 4: at], text[at]) / plain_chance(bad, text[at - 4: at], text[at]))
                 for at in range(4, len(text))]
        assert math.isclose(found[number], sum(parts) / len(parts), abs_tol=1e-8)


def test_probabilities_of_all_next_characters_add_up(spark):
    """The two models are proper: over all bytes that can follow a context, each one's mixture sums to 1."""
    decided = [(int.from_bytes(gram, "big"), good, bad) for gram, good, bad in ((b"xabcd", 3, 0), (b"xabce", 1, 2), (b"yabcd", 0, 5))]
    undecided = [(int.from_bytes(b"xabc" + bytes([last]), "big"), 0, 0) for last in range(256) if last not in b"de"]
    counts = spark.createDataFrame(decided + undecided, "gram long, good long, bad long")
    after = [row for row in url_filter.gram_chances(counts).collect() if row["gram"] >> 8 == int.from_bytes(b"xabc", "big")]
    assert len(after) == 256
    assert math.isclose(sum(row["good"] for row in after), 1) and math.isclose(sum(row["bad"] for row in after), 1)


def test_rare_blocked_grams_count_among_many_allowed_urls(spark):
    """A few blocked URLs teach their words, however many characters of allowed ones there are."""
    long_path = "".join(f"/part{n}" for n in range(400))
    urls = [f"http://shop{n}.com{long_path}" for n in range(400)] + [f"http://a.net/es/zqxjkvw{n}" for n in range(3)]
    urls += ["http://b.org/zqxjkvw", "http://b.org/wvkjxqz"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row["page_id"]: row["score"] for row in url_filter.judge_urls(rows, ALLOWED, BLOCKED).collect()}
    assert found[len(urls) - 2] < found[len(urls) - 1] - 0.3


def test_unseen_urls_of_both_kinds_are_told_apart(spark):
    """Hosts without a rule are judged right if their words occur in decided URLs, whatever the share of each kind."""
    rng = np.random.default_rng(1)
    kinds = {"com": ["garden", "school", "recipe", "museum"], "net/es": ["casino", "jackpot", "roulette", "poker"]}

    def make(kind, end, count):
        words = kinds[kind]
        return [f"http://{rng.choice(words)}{rng.integers(999)}.{end}/{rng.choice(words)}-{rng.choice(words)}" for _ in range(count)]

    blocked = [url.replace(".net/", ".net/es/") for url in make("net/es", "net", 40)]
    unseen = make("com", "org", 100) + make("net/es", "org", 100)
    urls = make("com", "com", 400) + blocked + unseen
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row["page_id"]: row["verdict"] for row in url_filter.judge_urls(rows, ALLOWED, BLOCKED).collect()}
    verdicts = [found[len(urls) - 200 + n] for n in range(200)]
    assert verdicts[:100].count("allow") >= 95 and verdicts[100:].count("block") >= 95
