"""Toxicity: held-out accuracy on made-up texts, and texts without words or labels."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from urbanair.llm import toxicity


def test_unseen_misspellings_are_found(spark, documents):
    rng = np.random.default_rng(2)
    common = ["".join(rng.choice(list("abcdefghijklmnoprstu"), 6)) for _ in range(300)]
    bad = ["grumbork", "grumborks", "grumborked", "zwackel", "zwackelt"]  # made-up insults
    rows, labels = [], []
    for number in range(2000):
        words = rng.choice(common, 60).tolist()
        if toxic := number % 4 == 0:
            words[10], words[40] = rng.choice(bad, 2)
        rows.append((number, " ".join(words)))
        labels.append((number, int(toxic)))
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(documents(rows), labelled)
    unseen = [" ".join([*rng.choice(common, 58), word, "Grumborky!"]) for word in ["zwackeln", "xgrumbork"] * 20]
    clean = [" ".join(rng.choice(common, 60)) for _ in range(40)]
    assert np.mean(toxicity.score_texts(pa.array(unseen), model) >= 0.3) > 0.9
    assert np.mean(toxicity.score_texts(pa.array(clean), model) >= 0.3) < 0.1


def test_odd_texts_and_missing_classes_have_scores(spark, documents):
    for labels in ([], [(0, 1), (None, 0), (2, None)], [(4, 1), (5, 0)]):
        model = toxicity.train(documents(ODD_TEXTS), spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [row[0] for row in documents(ODD_TEXTS).select(toxicity.toxicity_score(F.col("text"), model)).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= score <= 1 for score in scores)
        assert scores[0] == scores[1] == scores[2]


def plain_score(text: str, model: toxicity.ToxicityModel) -> float:
    """The score by its definition: n-grams of a word, words of a text and neutral words are averaged one by one."""
    words = [word.decode() for word in text.encode().split()]
    odds = 0.0
    for word in words:
        word = "\x02" + "".join(c.lower() for c in word).strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~") + "\x03"
        found = []
        for n in (3, 4):
            for at in range(len(word) - n + 1):
                code = 0
                for char in word[at: at + n]:
                    code = (code * 0x100000001B3 + ord(char)) % 2**64
                found.append(model.weights[(code ^ code >> 29) * 0xD6E8FEB86659FD93 % 2**64 >> 47])
        odds += sum(map(float, found)) / max(1, len(found))
    return 1 / (1 + math.exp(-model.bias - odds / (len(words) + toxicity.NEUTRAL_WORDS)))


def test_scores_follow_their_definition():
    rng = np.random.default_rng(5)
    model = toxicity.ToxicityModel(rng.normal(0, 20, toxicity.BUCKETS).astype(np.float32), -1.5)
    texts = [text or "" for text in ODD_TEXTS] + ["Ärger, ÄRGER! --- ... ñandú 数据", "a\tb\x0bc\u00a0d e\r\n", "word " * 3000 + "(last)"]
    texts = [text[:20000] for text in texts]
    found = toxicity.score_texts(pa.array(texts), model)
    assert np.allclose(found, [plain_score(text, model) for text in texts], atol=1e-6)


def test_shares_of_a_text_add_up(documents):
    rows, buckets, shares = toxicity.text_features(pa.array([text or "" for text in ODD_TEXTS]))
    sums = np.bincount(rows, shares, len(ODD_TEXTS))
    words = np.array([len((text or "").split()) for text in ODD_TEXTS])
    assert np.allclose(sums[[4, 5, 6, 15]], (words / (words + toxicity.NEUTRAL_WORDS))[[4, 5, 6, 15]]) and sums[1] == 0
