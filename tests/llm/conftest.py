"""Helpers for small tables of documents that the tests make up."""

from __future__ import annotations

import os
import sys

import pytest

from urbanair.llm.storage import table_store

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture
def documents(spark):
    """Make a documents table from texts or (doc_id, text) pairs."""
    def make(rows):
        rows = [row if isinstance(row, tuple) else (number, row) for number, row in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id long, text string")
    return make


@pytest.fixture
def store(spark):
    return table_store(spark, "tests")


@pytest.fixture
def tokenizer_path():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
