"""Odd rows that every operator on documents must take; all texts are made up for the tests."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, node string, label int, bands int, row string"


@pytest.fixture(scope="session")
def plain_text():
    """A text of n different words, the same for the same seed."""
    def make(n: int, seed: int = 0) -> str:
        drawn = random.Random(seed)
        return " ".join(f"w{drawn.randrange(99_991)}x" for _ in range(n))

    return make


@pytest.fixture(scope="session")
def odd_documents(spark, plain_text):
    """Nulls in every column, empty and very long texts, repeated rows, clashing column names."""
    texts = [None, "", " \n\t", "…", "one", plain_text(40), plain_text(40), plain_text(60_000, 2), "\x00\ud7ff 日本語 é"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "a", None, "x", 1, 2, "y") for i, t in enumerate(texts)]
    rows += [rows[5], rows[0], (None, None, None, None, None, None, None, None, None), (None, "no id here", *[None] * 7)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
