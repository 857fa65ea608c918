"""The operators applied to whole tables: each job takes (spark, source_dir).

``source_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url).
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm import (byte_bpe, decontamination, edited_copies, language, line_dedup, paragraph_dedup, pseudonyms,
                          quality, simhash, toxicity, url_filter)

#: Host and beginning of the path, and the verdict; the longest that fits wins.
URL_RULES = (
    ("com/", url_filter.ALLOW),
    ("example.com/en/", url_filter.BLOCK),
    ("www.example.com/en/", url_filter.ALLOW),
    ("net/es/", url_filter.BLOCK),
    ("net/fr/", url_filter.BLOCK),
)
#: Spark setting with the secret behind the pseudonyms.
PSEUDONYM_KEY = "spark.roadmart.pseudonymKey"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = _fold("doc_id", 3) == 1
    model = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = _fold("doc_id", 4) == 2
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items contained in documents, one row per document and item."""
    return decontamination.contained_items(_table(spark, source_dir, "documents"),
                                           _table(spark, source_dir, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that are spread over many sources."""
    docs = _table(spark, source_dir, "documents")
    return line_dedup.remove_widespread_lines(docs).select("doc_id", "removed_lines", "text")


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms.

    Without a secret in the session's settings a new one is made, which nobody
    keeps: the pseudonyms then can't be turned back, nor linked to another run's.
    """
    docs = _table(spark, source_dir, "documents")
    return pseudonyms.pseudonymise(docs, spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)).select("doc_id", "replaced_values", "text")


def edited_copy_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited copy, and how alike they are."""
    return edited_copies.compare_with_edited(_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    model = url_filter.train(url_filter.example_urls(spark))
    judged = url_filter.judge(_table(spark, source_dir, "pages"), URL_RULES, model)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that documents share, and which copies would be removed."""
    return paragraph_dedup.repeated_paragraphs(_table(spark, source_dir, "documents"))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of what they decode to."""
    docs = _table(spark, source_dir, "documents")
    summed = byte_bpe.round_trip(docs, byte_bpe.read_ranks(byte_bpe.default_rank_file()))
    return docs.select("doc_id", summed.alias("sums")).select("doc_id", "sums.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a third of the known ones is held out of training."""
    docs = _table(spark, source_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
