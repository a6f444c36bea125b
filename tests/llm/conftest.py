"""Small document tables with odd rows; all texts, numbers and insults are made up for the tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, f string, size string, source_ string"
PROSE = " ".join(f"word{i % 97} and{i}" for i in range(60))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows, and columns with names that operators use."""
    rows = [(1, PROSE, "en", "a", 10, "x", "y", "z"), (2, PROSE + " end", "en", "a", 10, None, None, None),
            (3, PROSE, "en", None, None, None, None, None), (3, PROSE, "en", None, None, None, None, None),
            (4, "", "de", "b", 0, None, None, None), (5, None, None, "b", None, None, None, None),
            (None, "no id here", None, None, None, None, None, None),
            (6, "mail me at jo@mail.example.com or +1 (714) 555-9345 now", "en", "b", 5, None, None, None),
            (7, "long " * 3000 + "x" * 3000, "en", "c", 18000, None, None, None),
            (8, " \t\n\r\x0b\f ", "fr", "c", 7, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("TOKENIZER_DIR must name the folder with the tokenizer files")
    return folder
