"""Rows that every operator must cope with; all texts are made up."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, fp string, _row int, label int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null ids, texts and sources, empty and long texts, repeated rows, clashing column names."""
    long_text = " ".join(f"word{i % 977}x{i % 31}" for i in range(30_000))
    rows = [(1, None, "en", "a", None), (2, "", "en", "b", 0), (3, " \n\t ", None, None, 4), (4, "one", "en", "a", 3),
            (4, "one", "en", "a", 3), (4, "other words under the same id", "en", "a", 30), (None, "no id here at all", "en", "b", 17),
            (None, None, None, None, None), (7, long_text, "en", "c", len(long_text)), (8, long_text, "en", "d", len(long_text)),
            (9, "é漢字 🙂 <|endoftext|> 12\r\n\n", "zz", "c", 30)]
    return spark.createDataFrame([(*row, "x", 5, 1) for row in rows], DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
