"""The registered corpus jobs and the pipeline, over whole small tables."""

from __future__ import annotations

import zlib

import corpus_pipeline
from roadmart.llm import jobs


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_scores_hold_out_their_folds(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for job, folds, held, threshold in ((jobs.quality_scores, 3, 1, 0.5), (jobs.toxicity_scores, 4, 2, 0.3)):
        rows = job(spark, sf0001).collect()
        assert len(rows) == documents
        for r in rows:
            assert r.held_out == (fold(r.doc_id, folds) == held)
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)


def test_labels_held_out_change_no_score(spark, sf0001, scratch_dir):
    """The same scores come from labels that are turned round in the held-out fold."""
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    for job, label, held in ((jobs.quality_scores, "quality", "% 3 = 1"), (jobs.toxicity_scores, "toxic", "% 4 = 2")):
        folder = f"{scratch_dir}/{label}"
        spark.read.parquet(f"{sf0001}/documents.parquet").write.parquet(f"{folder}/documents.parquet")
        labels.selectExpr("doc_id", f"if(crc32(cast(cast(doc_id as string) as binary)) {held}, 1 - {label}, {label}) as {label}"
                          ).write.parquet(f"{folder}/labels.parquet")
        before, after = (sorted((r.doc_id, round(r.score, 9)) for r in job(spark, d).collect()) for d in (sf0001, folder))
        assert before == after


def test_pseudonyms_depend_on_the_session_secret(spark, sf0001):
    def texts():
        return {(r.doc_id, r.text) for r in jobs.pseudonymised_documents(spark, sf0001).where("replaced_values > 0").collect()}

    assert not texts() & texts()
    spark.conf.set(jobs.PSEUDONYM_KEY, "made up for this test")
    try:
        assert texts() == texts() != set()
    finally:
        spark.conf.unset(jobs.PSEUDONYM_KEY)


def test_each_stage_of_the_pipeline_only_removes(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns
        ids = [r.doc_id for r in after.select("doc_id").collect()]
        assert set(ids) <= kept and len(ids) >= 0.5 * len(kept), name
        docs, kept = corpus_pipeline.stored(after), set(ids)
    assert {r.doc_id for r in corpus_pipeline.run(spark, sf0001).select("doc_id").collect()} == kept
