"""Pseudonyms: form, validity, links between documents, and all else untouched. All personal data here is made up."""

from __future__ import annotations

import re

from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from urbanair.llm import pseudonyms

CARD, PHONE, ADDRESS = "4539578763621486", "+1 (217) 555-0142", "10.20.30.40"
VALUES = [CARD, "4539 5787 6362 1486", PHONE, "217-555-0142", ADDRESS, "jane.doe@mail.example.com", "1987-06-05", "05/06/1987", "123-45-6789",
          'token = "0123456789abcdef0123456789abcdef01234567"']
OTHERS = ["4539578763621487", "300.1.2.3", "1987-13-45", "000-12-3456", "1.2.3.4.5", "version 1.2.3", "12345", "a@b", "x1234567890123456"]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def replace(documents, texts, key="k"):
    found = documents(texts).select("doc_id", pseudonyms.pseudonymize(F.col("text"), key).alias("text"))
    return [row["text"] for row in sorted(found.collect())]


def form(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


def test_valid_values_are_replaced_in_their_form(documents):
    new = replace(documents, [f"Ça: {value}, und {value}." for value in VALUES])
    inner = [text.split(", und ")[0][4:] for text in new]
    for value, text, found in zip(VALUES, new, inner):
        assert text == f"Ça: {found}, und {found}." and value not in text, text
        if value not in (ADDRESS, VALUES[-1]):
            assert form(found) == form(value)
    assert luhn(inner[0]) and inner[1].replace(" ", "") == inner[0]
    assert re.sub(r"\D", "", inner[2])[1:] == re.sub(r"\D", "", inner[3])
    assert all(int(part) < 256 for part in inner[4].split("."))
    assert inner[5].endswith("@mail.example.com")
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', inner[9])
    assert replace(documents, [f"Ça: {CARD}, und {CARD}."], key="other") != new[:1]


def test_everything_else_stays(documents):
    texts = [*ODD_TEXTS, *(f"see {value} here" for value in OTHERS), " ".join(OTHERS)]
    assert replace(documents, texts) == texts
    assert replace(documents, [f"{CARD} {CARD}", f"{PHONE}\n{ADDRESS}"])[0].split(" ")[0] != CARD


def test_secrets_of_letters_alone_are_replaced(documents):
    texts = ["password=correcthorsebatterystaple", "my secret: correcthorsebatterystaple"]  # made up for this test
    for text, new in zip(texts, replace(documents, texts)):
        assert "correcthorsebatterystaple" not in new and form(new) == form(text)


def test_numbers_and_characters_are_permuted_without_collisions(spark):
    found = spark.range(600).select(pseudonyms.permute_number(F.col("id"), 20, 30, "k").alias("n"),
                                    pseudonyms.permute_characters(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("c")).collect()
    assert sorted(row["n"] for row in found) == list(range(600))
    assert len({row["c"] for row in found}) == 600 and all(re.fullmatch(r"\d{3}", row["c"]) for row in found)
