"""Small document tables for the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from texts, with other columns beside them."""

    def make(texts, ids=None):
        ids = ids or range(len(texts))
        rows = [(i, t, "en", "made-up", None) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts, made up for these tests, that trip careless splitting."""
    return [
        None, "", " ", "\n", "a", "a  b", " lead", "trail ", "tab\t and\n \nlines\n\n  x", "we'll 'tis don't 'l",
        "naïve Straße 日本語 text", "end<|endoftext|> of  <|endoftext|>", "\x1c odd  　blank", "x" * 3000,
        "same words here " * 400, "same words here " * 400, "12,345.67 #!?*** a_b-c", "\U0001f600 emoji \U0001f469‍\U0001f680",
    ]
