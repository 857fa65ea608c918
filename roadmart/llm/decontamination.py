"""Benchmark items inside training documents, found by MinHash containment.

A short test item in a long document hardly changes the document's own MinHash,
so documents aren't sketched at all.  Each item is sketched by its smallest
shingle hashes, and a document is a candidate if it holds any of them.  Items
are partitioned by size, and each partition's sketches are just so long that a
document with the required share of an item's shingles can't miss all of the
sketch.  Candidates are then verified by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.columns import unused_name
from roadmart.session import stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Tables of up to this many (hash, item) rows, 16 bytes each, go to all executors.
BROADCAST_ROWS = 500_000


def _with_shingles(rows: DataFrame, text: str, *keys: str, sizes: Sequence[int] = ()) -> DataFrame:
    """``keys`` and ``shingles``: hashes of all runs of some numbers of words, each once.

    Words are runs of letters and digits in lower case.  Without ``sizes``, runs
    have five words, and a shorter text is a single run.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    hashed = rows.select(*keys, F.transform(words, lambda word: F.xxhash64(word)).alias("_words"))
    n = F.size("_words")

    def runs(size: int) -> Column:
        return F.transform(F.sequence(F.lit(0), n - size), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(size)]))

    if sizes:
        found = F.concat(*[F.when(n >= size, runs(size)).otherwise(F.array().cast("array<bigint>")) for size in sizes])
    else:
        found = F.when(n >= SHINGLE_WORDS, runs(SHINGLE_WORDS))
        for size in range(1, SHINGLE_WORDS):
            found = found.when(n == size, runs(size))
    return hashed.select(*keys, F.array_distinct(found).alias("shingles"), n.alias("words"))


def sketch_length(shingles: Column, containment: float = MIN_CONTAINMENT) -> Column:
    """Sketch length of the size partition (up to 8, 16, 32 ... shingles) an item is in.

    Of n shingles, a document that holds the required share lacks at most
    (1 - share) * n; one more than that can't all be missing.
    """
    largest = F.pow(F.lit(2.0), F.greatest(F.lit(3.0), F.ceil(F.log2(shingles))))
    return (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")


def _small(rows: DataFrame) -> DataFrame:
    """``rows`` (of a fixed small width), marked for broadcast if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def contained_items(docs: DataFrame, items: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Which test items (``item_id``, ``text``) are in which documents (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id`` and ``containment``, the share of the
    item's distinct shingles that the document holds, where it reaches the
    given one.  Items of fewer than five words must be in the document as a whole.
    Null texts and those without a word match nothing.  A pair of ids that occurs in several
    rows is returned once, with its highest share; null ids count as an id.
    """
    known = stored(_with_shingles(items.select("item_id", "text").distinct(), "text", "item_id")
                   .where(F.col("shingles").isNotNull()))
    # Documents are cut into runs of five words, and shorter ones only for items as short.
    sizes = [r[0] for r in known.select(F.least("words", F.lit(SHINGLE_WORDS))).distinct().collect()] or [SHINGLE_WORDS]
    sketches = stored(known.select("item_id", F.explode(F.slice(
        F.array_sort("shingles"), F.lit(1), sketch_length(F.size("shingles"), containment))).alias("shingle")))
    held = _with_shingles(docs, "text", "doc_id", sizes=sizes).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    candidates = stored(held.join(_small(sketches), "shingle").select("doc_id", "item_id").distinct()
                        .groupBy("doc_id").agg(F.collect_list("item_id").alias("items"),
                                               F.max(F.col("item_id").isNull()).alias("no_item_id")))
    texts = docs.select("doc_id", "text").join(
        candidates.withColumnRenamed("doc_id", "_doc"), F.col("doc_id").eqNullSafe(F.col("_doc")))
    found = _with_shingles(texts, "text", "doc_id", "items", "no_item_id", sizes=sizes).withColumnRenamed("shingles", "_held")
    ids = F.when(F.col("no_item_id"), F.concat("items", F.array(F.lit(None)))).otherwise(F.col("items"))
    pairs = found.select("doc_id", "_held", F.explode(ids).alias("_item")).join(
        known, F.col("item_id").eqNullSafe(F.col("_item")))
    share = F.size(F.array_intersect("_held", "shingles")) / F.size("shingles")
    return (pairs.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def remove_contaminated(docs: DataFrame, items: DataFrame, containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``docs`` without those that contain a test item; rows that share an id go together."""
    name = unused_name(docs.columns, "leaked")
    leaked = contained_items(docs, items, containment).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")
