"""From raw documents to training tokens.

Five stages, each written as a table and read again by the next: low-quality
documents go, lines repeated across many sources are cut out, one document of each
group of near copies stays, documents with benchmark items go, and what is left
is encoded as token ids and decoded again.

A stage is a function of (spark, docs, source_dir).  ``docs`` has the columns of the
``documents`` table, and so has the result of every stage but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from roadmart.llm.columns import unused_name
from roadmart.session import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    It is trained on the labelled documents among ``docs``.
    """
    model = quality.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.where(quality.quality_score(docs, model) >= 0.5)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut out lines found on many sources; ``n_chars`` follows the text."""
    cut = line_dedup.remove_widespread_lines(docs).withColumn(
        "n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cut.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that share this id, all stay; so do groups without any id.
    """
    name = unused_name(docs.columns, "copy")
    found = simhash.near_duplicates(docs)
    copies = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(name))
    return docs.join(copies.distinct(), F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document's token ids, in ``tokens``, and the digest of the text they decode to."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    coded = docs.select("doc_id", "lang", "source", byte_bpe.tokens_and_check(docs, ranks).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.*")


STAGES = [
    ("quality", keep_good_text),
    ("boilerplate lines", cut_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
