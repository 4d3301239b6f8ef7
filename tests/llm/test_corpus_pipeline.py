"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from urbanair.llm import queries


@pytest.mark.parametrize("stage, kept", [(corpus_pipeline.drop_repeats, 9), (corpus_pipeline.drop_similar, 7)])
def test_one_row_of_each_group_stays_whatever_its_id(spark, documents, store, stage, kept):
    rows = [(None, "a copy without a number"), (1, "a copy without a number"), (None, "some text that stands alone"),
            (1, "another one with a number used twice"), (5, "the same row"), (5, "the same row"), (5, "the same row"),
            (None, "nobody has an id"), (None, "nobody has an id"), (7, "first or last of two"), (9, "first or last of two")]
    found = Counter(map(tuple, stage(spark, store(documents(rows)), "").collect()))
    assert found == Counter([*rows[1:5], rows[7], (kept, "first or last of two")])


def test_all_stages_keep_clean_documents_and_write_sequences_that_decode_to_them(spark, tmp_path):
    """Made-up documents, some of them rude, repeated or with made-up personal data."""
    from tokenizers import Tokenizer

    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("gar", "mol", "ten", "sil", "por", "vek") for b in ("den", "ta", "rim", "os", "lu", "na")]
    clean = [" ".join(rng.choice(words, 60)) for _ in range(120)]
    rude = [" ".join(rng.choice(["idiotic", "moronic", "stupidest", "loser", *words[:4]], 40)) for _ in range(30)]
    rows = list(enumerate([*clean, *rude, clean[0].upper(), clean[1], "write to jane.doe@example.com " + clean[2], None, ""]))
    spark.createDataFrame([(n, text, "x", 1) for n, text in rows], "doc_id long, text string, _row string, row int").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, 1, int(120 <= n < 150)) for n, _ in rows[:150]], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    found = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        ids, at = np.frombuffer(row["ids"], "<u4"), 0
        assert len(ids) == sum(row["lengths"]) <= 1024
        for doc_id, length in zip(row["doc_ids"], row["lengths"]):
            assert ids[at + length - 1] == 2
            found[doc_id] = tokenizer.decode(ids[at: at + length - 1].tolist(), skip_special_tokens=False)
            at += length
    assert not set(found) & set(range(120, 150)) and not {0, 1} & set(found)
    assert all(found[n] == clean[n] for n in range(3, 120))
    assert "jane.doe@example.com" not in found[152] and found[152].endswith(clean[2]) and "@" in found[152]
    assert len({153, 154} & set(found)) == 1


def test_sequences_of_no_documents(documents, spark):
    assert corpus_pipeline.pack(spark, documents([]).withColumn("more", F.lit(1)), "").collect() == []
