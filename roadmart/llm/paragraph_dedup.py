"""Passages repeated across documents or within one, found by MinHash and reported whole.

Copied passages seldom begin and end where a line does, so every stretch of
``SPAN_WORDS`` words counts as a paragraph.  Its MinHash is the run of
``RUN_WORDS`` words whose first shingle has the smallest hash.  Paragraphs that
overlap mostly share it, which leaves one row for about eight words, and equal
paragraphs have the same one whatever surrounds them: a repeated passage of
``SPAN_WORDS`` words or more is never missed.  One band of one such long run is
enough, since texts with 0.8 of their five-word shingles in common differ in
about one word of 45 and so share whole paragraphs in between.

Each run is tied to its first occurrence.  Runs at the same distance from theirs
form a passage, which grows word by word to both sides as far as the texts agree.
Stretches with changed words between them become one passage if 0.8 of their
shingles are in common.  Passages tied to the same text, directly or through
others, form a component, of which the first stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.llm.fingerprints import SHINGLE_WORDS, shingle_hashes
from roadmart.llm.text_features import BETWEEN_SPACES, blocks, tokens
from roadmart.operators.graph import component_labels
from roadmart.session import stored

RUN_WORDS = 15
SPAN_WORDS = 2 * RUN_WORDS - 1
SIMILARITY = 0.8

_PLACE = ("doc_id", "first_word", "words")


def run_starts(shingles: np.ndarray, n: int) -> np.ndarray:
    """Where the MinHash runs of a text start, given its shingles' hashes and its number ``n`` of runs.

    They are at most ``RUN_WORDS`` words apart, so they adjoin.
    """
    windows = np.lib.stride_tricks.sliding_window_view(shingles[:n], min(RUN_WORDS, n))
    chosen = np.zeros(n, bool)
    for first in range(0, len(windows), 4096):
        part = windows[first:first + 4096]
        chosen[part.argmin(1) + np.arange(first, first + len(part))] = True
    starts = np.flatnonzero(chosen)
    # Text that repeats itself at once ("ha ha ha ...") would have a run at every word.
    new = np.append(True, shingles[starts[1:]] != shingles[starts[:-1]])
    since = starts - starts[new][np.cumsum(new) - 1]
    spread = np.append(True, np.diff(since // (RUN_WORDS // 2)) != 0)
    return starts[new | spread | np.append(new[1:], True)]


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(row, word hashes) of each text of a batch that has words."""
    for first, end, data, bounds in blocks(batch["text"]):
        words, rows, _ = tokens(data, bounds, BETWEEN_SPACES)
        ends = np.searchsorted(rows, np.arange(end - first + 1))
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            if b > a:
                yield first + i, words[a:b]


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate(parts).astype(kind, copy=False))


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's runs: where they start, their hashes and their length in words."""
    for batch in batches:
        ids, sizes, starts, hashes = [], [], [], []
        for row, words in _words(batch):
            runs = shingle_hashes(words, RUN_WORDS)
            at = run_starts(shingle_hashes(words), len(runs))
            ids.append(batch["doc_id"][row].as_py())
            sizes.append(min(RUN_WORDS, len(words)))
            starts.append(at)
            hashes.append(runs[at].view(np.int64))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), _lists(starts, np.int32), _lists(hashes, np.int64)],
                ["doc_id", "size", "starts", "runs"])


def _beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words before (side -1) or after (side 1) the places asked for, nearest first."""
    for batch in batches:
        ids, sides, places, found = [], [], [], []
        for row, words in _words(batch):
            short = (words >> np.uint64(32)).astype(np.uint32).view(np.int32)
            for place in batch["places"][row].as_py():
                at, side = place["at"], place["side"]
                ids.append(batch["doc_id"][row].as_py())
                sides.append(side)
                places.append(at)
                found.append(short[at:at + RUN_WORDS] if side > 0 else short[max(0, at - RUN_WORDS):at][::-1])
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sides, pa.int32()), pa.array(places, pa.int32()), _lists(found, np.int32)],
                ["doc_id", "side", "at", "beside"])


def joined_stretches(firsts: list[int], ends: list[int]) -> list[tuple[int, int, float]]:
    """Join equal stretches of two texts while enough of their shingles are in common.

    ``firsts`` and ``ends`` bound the stretches, in order.  Returns (first word,
    words, Jaccard similarity of the shingles) of each passage.
    """
    passages: list[tuple[int, int, float]] = []
    lost = 0
    for first, end in zip(firsts, ends):
        if passages:
            start, words, _ = passages[-1]
            gap = first - start - words
            more = gap + SHINGLE_WORDS - 1 if gap > 0 else 0
            shingles = max(1, end - start - SHINGLE_WORDS + 1)
            common = shingles - lost - more
            if common >= SIMILARITY * (2 * shingles - common):
                lost += more
                passages[-1] = (start, max(end - start, words), common / (2 * shingles - common))
                continue
        passages.append((first, end - first, 1.0))
        lost = 0
    return passages


def _copied_runs(docs: DataFrame) -> DataFrame:
    """Adjoining runs that stand elsewhere before: where they are, and how far from the text they repeat."""
    marked = stored(docs.mapInArrow(_marked, "doc_id long, size int, starts array<int>, runs array<long>"))
    runs = marked.select("doc_id", "size", F.explode(F.arrays_zip("starts", "runs")).alias("run")).select(
        "doc_id", "size", F.col("run.starts").alias("at"), F.col("run.runs").alias("run"))
    # Stored, so that Spark can split a run that very many documents hold.
    first = stored(runs.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select("run", F.col("first.doc_id").alias("of_doc"), F.col("first.at").alias("of_at")))
    copies = runs.join(first, "run").where((F.col("doc_id") != F.col("of_doc")) | (F.col("at") != F.col("of_at")))
    lined_up = copies.groupBy("doc_id", "of_doc", (F.col("at") - F.col("of_at")).alias("shift")).agg(
        F.sort_array(F.collect_set("at")).alias("at"), F.max("size").alias("size"))
    firsts = F.filter("at", lambda x, i: (i == 0) | (x - F.get("at", i - 1) > RUN_WORDS))
    lasts = F.filter("at", lambda x, i: F.coalesce(F.get("at", i + 1) - x > RUN_WORDS, F.lit(True)))
    return lined_up.select("doc_id", "of_doc", "shift", "size", F.explode(F.arrays_zip(
        firsts.alias("first"), lasts.alias("last"))).alias("run")).select(
        "doc_id", "of_doc", "shift", F.col("run.first").alias("first"), (F.col("run.last") + F.col("size")).alias("end"))


def _grown(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Copied passages in full, with the place they repeat in ``origin``."""
    ends = runs.select("doc_id", "of_doc", "shift", F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("first").alias("at")),
        F.struct(F.lit(1).alias("side"), F.col("end").alias("at")))).alias("place")).select(
        "doc_id", "of_doc", "shift", "place.side", "place.at", (F.col("place.at") - F.col("shift")).alias("of_at"))
    asked = ends.select("doc_id", "at", "side").union(ends.select("of_doc", "of_at", "side")).groupBy("doc_id").agg(
        F.collect_set(F.struct("at", "side")).alias("places"))
    # Stored, so that Spark can split a place that very many copies repeat.
    beside = stored(docs.join(asked, "doc_id").select("doc_id", "text", "places")
                    .mapInArrow(_beside, "doc_id long, side int, at int, beside array<int>")
                    .groupBy("doc_id", "side", "at").agg(F.max("beside").alias("beside")))
    others = beside.select(F.col("doc_id").alias("of_doc"), "side", F.col("at").alias("of_at"), F.col("beside").alias("of_beside"))
    differs = F.array_position(F.zip_with("beside", "of_beside", lambda a, b: a.eqNullSafe(b)), False)
    more = F.when(differs > 0, differs - 1).otherwise(F.size("beside")).cast("int")
    reached = (F.col("at") + F.col("side") * more).alias("at")
    grown = (ends.join(beside, ["doc_id", "side", "at"]).join(others, ["of_doc", "side", "of_at"])
             .select("doc_id", "of_doc", "shift", "side", reached).groupBy("doc_id", "of_doc", "shift").agg(
        F.sort_array(F.collect_list(F.when(F.col("side") < 0, F.col("at")))).alias("firsts"),
        F.sort_array(F.collect_list(F.when(F.col("side") > 0, F.col("at")))).alias("ends")))
    join = F.udf(joined_stretches, "array<struct<first_word: int, words: int, similarity: double>>", useArrow=True)
    return grown.select("doc_id", "of_doc", "shift", F.explode(join("firsts", "ends")).alias("found")).select(
        "doc_id", "found.*", F.struct(F.col("of_doc").alias("doc_id"), (F.col("found.first_word") - F.col("shift")).alias("first_word"),
                                      F.col("found.words").alias("words")).alias("origin")).distinct()


def _same_place(doc: Window) -> Column:
    """Whether a place and the one before it in its document overlap by ``SIMILARITY``."""
    end, before = F.col("first_word") + F.col("words"), F.lag("first_word").over(doc)
    end_before = before + F.lag("words").over(doc)
    return F.least(end, end_before) - F.col("first_word") >= SIMILARITY * (F.greatest(end, end_before) - before)


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that stand in several places.

    Returns ``doc_id``, ``first_word`` and ``words`` (where the passage is and how
    long, counted in words between white space), ``similarity`` (to the passage it
    repeats), ``component`` (the same for all copies), ``copies`` (how many there
    are) and ``kept``: true for the first occurrence by ``doc_id`` and place, which
    stays when the others are removed.  A text that repeats parts of several others
    has a passage for each, and these may overlap.

    Passages of ``SPAN_WORDS`` words are always found, shorter ones down to
    ``RUN_WORDS`` words often, and still shorter texts if they are equal as a whole.
    Null and empty texts have none.  Rows without an id can't be named and are left
    out; rows that share an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    copies = stored(_grown(docs, stored(_copied_runs(docs))))
    origins = stored(copies.select("origin").distinct())
    doc = Window.partitionBy("doc_id").orderBy("first_word", "words", "origin")
    places = copies.select(*_PLACE, "origin").union(origins.select("origin.*", "origin"))
    links = places.select(F.col("origin").alias("a"), F.lag("origin").over(doc).alias("b"), _same_place(doc).alias("same")).where("same")
    labels = component_labels(links.select("a", "b")).withColumnRenamed("node", "origin")
    named = stored(origins.join(labels, "origin", "left").withColumn("component", F.coalesce("component", "origin")))
    found = copies.join(named, "origin").select(*_PLACE, "similarity", "component", F.lit(False).alias("kept"))
    first = named.where("origin.doc_id = component.doc_id").groupBy("component").agg(
        F.min("origin.first_word").alias("first_word"), F.max(F.col("origin.first_word") + F.col("origin.words")).alias("end"))
    found = stored(found.union(first.select("component.doc_id", "first_word", F.col("end") - F.col("first_word"),
                                            F.lit(1.0), "component", F.lit(True))))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("copies"))
    return found.join(sizes, "component").select(
        *_PLACE, "similarity", F.xxhash64("component").alias("component"), "copies", "kept")
