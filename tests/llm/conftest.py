"""Rows that every document operator has to bear."""

from __future__ import annotations

import os

import pytest

DOC_SCHEMA = "doc_id bigint, text string, lang string, n_words string"


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark):
    """The small documents table, plus nulls, empty, odd and repeated texts."""
    folder = os.environ["TEST_DATA_DIR"]
    rows = [(r.doc_id, r.text, r.lang, None) for r in spark.read.parquet(f"{folder}/sf0.001/documents.parquet").collect()]
    long = " ".join(f"w{i % 9973}" for i in range(60_000))
    made_up = [
        None, "", " ", "\n\t ", "a", "x y z  w\u001cv", "don't  stop\r\n\x0bnow ", "<|endoftext|> é é İ ΟΔΟΣ", "😀 " * 30,
        "one two three", "one two three", long, long + " end", "the same line\n" * 40, "  lead and trail  \n ",
    ]
    rows += [(10_000 + i, text, None, "x") for i, text in enumerate(made_up)]
    rows += [(None, "no id here", "en", None), (10_003, "\n\t ", None, "x")]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
