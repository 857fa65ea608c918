"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARES = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of about ``max_rows`` labelled documents at most.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; null labels and
    ids don't count.  Which documents are taken depends only on a hash of
    their id, so every run takes the same.  The sampled labels are at most a
    few rows over ``max_rows`` and small, hence sent to all executors instead of
    moving the texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label")).distinct()
    share = min(1.0, max_rows / max(known.count(), 1))
    taken = known.where(F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(_SHARES)) < int(share * _SHARES))
    return docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id").select("text", "label")
