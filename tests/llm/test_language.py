"""Language identification: held-out accuracy on sample documents, codes, and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadmart.llm import jobs, language


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).join(known, "doc_id").where("held_out")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert n > 200 and right / n >= 0.98


def test_held_out_labels_are_not_used(spark, tmp_path):
    """Half of the documents lie about their language; all of these are held out."""
    lie = F.crc32(F.col("id").cast("string").cast("binary")) % 3 == 1
    docs = spark.range(600).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "the house and the garden").otherwise("das haus und der garten").alias("text"),
        F.when((F.col("id") % 2 == 0) != lie, "en").otherwise("de").alias("lang"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {(r.doc_id % 2, r.lang_pred) for r in jobs.document_languages(spark, str(tmp_path)).collect()}
    assert found == {(0, "en"), (1, "de")}


@pytest.mark.parametrize("languages", [1, 2, 4, 5, 9, 40])
def test_codewords_are_far_apart(languages):
    code = language.codewords(languages)
    assert code.shape[0] == languages and set(np.unique(code)) <= {-1, 1}
    apart = (code[:, None] != code).sum(2)[~np.eye(languages, dtype=bool)]
    assert (apart >= max(1, code.shape[1] // 5)).all()


def test_a_wrong_bit_is_corrected():
    code = language.codewords(4)
    margins = 3.0 * code
    margins[np.arange(4), np.arange(4)] *= -1
    chances = language._chances(margins, code, np.full(code.shape, 1 / code.shape[1]))
    assert (chances.argmax(1) == np.arange(4)).all()


def test_odd_rows(spark, odd_documents, no_documents):
    model = language.train(odd_documents)
    assert model.languages == ["en", "zz"]
    rows = odd_documents.select("text", language.language_of(odd_documents, model).alias("found")).collect()
    assert len(rows) == odd_documents.count()
    for text, found in rows:
        assert (found.lang == language.UNDETERMINED) == (not any(map(str.isalpha, text or "")))
        assert 0 <= found.score <= 1
    unknown = language.train(no_documents)
    assert unknown.languages == []
    assert {r[0].lang for r in odd_documents.select(language.language_of(odd_documents, unknown)).collect()} == {"und"}
    assert no_documents.select(language.language_of(no_documents, model)).count() == 0


def test_long_and_short_texts_agree():
    texts = ["a garden " * 50_000, "a garden " * 50]
    found = np.concatenate(list(language._shares_of(pa.array(texts))))
    assert np.abs(found[0] - found[1]).max() < 0.01
