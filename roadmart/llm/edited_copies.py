"""How well fingerprints tell an edited copy from an unrelated text.

Every document is compared with a copy of itself whose last third was
overwritten from the beginning of the next document, and with that next
document itself, "next" meaning by descending id.  Documents are dealt into
ranges of ids, so that neighbours meet in one task; only the first document of
every range is sent to two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.fingerprints import fingerprints, likeness

SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
#: Rows handled at a time.
_ROWS = 256


def edited(text: str, following: str) -> str:
    """``text`` with its last third overwritten by the beginning of ``following``."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours; rows come by range, its own first and then the next one's first."""
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    held: tuple | None = None  # the document before: range, id, text, fingerprint
    for batch in batches:
        for first in range(0, len(batch), _ROWS):
            part = batch.slice(first, _ROWS)
            pairs = []
            for row in zip(*(part[c].to_pylist() for c in ("range", "doc_id", "text")), fingerprints(part["text"]),
                           part["only_next"].to_pylist()):
                if held and held[0] == row[0]:
                    pairs.append((held, row))
                held = None if row[-1] and (held is None or held[0] == row[0]) else row
            copies = [edited(a[2], b[2]) for a, b in pairs]
            out = [(a[1], len(a[2]), hashlib.sha256(copy.encode()).hexdigest(), a[3], mark, likeness(a[3], mark),
                    likeness(a[3], b[3]))
                   for (a, b), copy, mark in zip(pairs, copies, fingerprints(pa.array(copies, pa.string())))]
            if out:
                ids, *columns = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, columns)], names)


def _ranges(doc_id: Column, cuts: list[int], before: dict[int, tuple[int, int]]) -> Column:
    """The range of an id, and the one before it if the id is the first of its range."""
    @F.arrow_udf("struct<own: int, before: int>")
    def dealt(ids: pa.Array) -> pa.Array:
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        values = ids.fill_null(0).to_numpy()
        own = len(cuts) - np.searchsorted(np.array(cuts, np.int64), values, "right")
        own[~known] = len(cuts)
        firsts = [before.get(r) for r in own.tolist()]
        sent = [f[1] if f and f[0] == i else None for f, i in zip(firsts, ids.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(own, pa.int32()), pa.array(sent, pa.int32())], ["own", "before"])

    return dealt(doc_id)


def compare_with_edited(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every document and its edited copy, and compare them.

    ``docs`` has ``doc_id`` and ``text``.  Null texts count as empty; null ids
    come last and equal ids in the order of their texts.  After the last
    document comes the first; a document alone in the table is its own next.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ranges or 8 * tasks
    shares = [i / ranges for i in range(ranges)]
    cuts = sorted({int(c) for c in docs.approxQuantile("doc_id", shares, 0.2 / ranges)})
    first = {r.own: r.first for r in docs.select(_ranges(F.col("doc_id"), cuts, {}).own.alias("own"), "doc_id")
             .groupBy("own").agg(F.max("doc_id").alias("first")).collect()}
    order = sorted(first)
    before = {r: (first[r], order[i - 1]) for i, r in enumerate(order)}
    dealt = docs.select("doc_id", "text", _ranges(F.col("doc_id"), cuts, before).alias("at"))
    places = F.filter(F.array("at.own", "at.before"), lambda r: r.isNotNull())
    return (dealt.select("doc_id", "text", F.posexplode(places).alias("only_next", "range"))
            .withColumn("only_next", F.col("only_next") == 1)
            .repartition(tasks, "range")
            .sortWithinPartitions("range", "only_next", F.col("doc_id").desc_nulls_last(), "text")
            .mapInArrow(_compare, SCHEMA))
