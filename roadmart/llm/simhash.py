"""Near-duplicate documents by SimHash and multi-index hashing.

A document's 64-bit fingerprint holds, bit by bit, the majority of its word
shingles' XXH64 hashes.  Documents whose fingerprints differ in few bits are
near copies.  Pairs are found without comparing all fingerprints: if two of
them differ in at most two bits, either their upper halves differ in at most
one bit or their lower halves are equal.  So each distinct fingerprint is
looked up in a table of upper halves with every value of a Hamming ball of
radius one, and in a table of lower halves with its own value; the complete
distance is then checked.

A group of thousands of near copies shares its halves, and looking these up
would compare all of its members.  Fingerprints that meet such a crowded
table entry are linked through the full 64-bit balls instead: two
fingerprints differ in at most two bits exactly if some value lies within one
bit of both, so each is tied to the smallest fingerprint around every such
value.  That takes 65 rows per fingerprint, however large the group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.operators.graph import component_labels
from roadmart.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Table entries with more fingerprints than this go through the full balls.
CROWDED = 64

_UPPER, _LOWER = 0, 1

#: Every single bit of a 64-bit value, as signed integers.
_BITS = [1 << i for i in range(63)] + [-(1 << 63)]


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    Words stand between ASCII white space, A-Z count as lower case, repeated
    shingles count each time.  Shorter texts form one shingle; texts without
    words have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 8192):
        part = hashes[first:first + 8192]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint16)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text, shingle_words: int = SHINGLE_WORDS):
    """``simhash`` of a string column, as a long column."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle_words) for t in texts), pa.int64())

    return fingerprints(text)


def _table(fingerprints: DataFrame) -> DataFrame:
    """One row per fingerprint and half: (half, value, fp)."""
    return fingerprints.select("fp", F.posexplode(F.array(
        F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(0xFFFFFFFF))).alias("half", "value"))


def _lookups(fingerprints: DataFrame) -> DataFrame:
    """The values with which each fingerprint is looked up: (half, value, fp).

    For the upper half: its own value, and those with one more bit set.  A
    pair whose halves differ in one bit is so found once, from the side that
    lacks the bit.
    """
    upper, lower = F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(0xFFFFFFFF)
    flips = F.array(*[F.lit(bit).cast("long") for bit in _BITS[:32]])
    balls = F.filter(F.transform(flips, lambda bit: upper.bitwiseOR(bit)), lambda v: v != upper)
    values = F.concat(F.array(F.struct(F.lit(_LOWER).alias("half"), lower.alias("value")),
                              F.struct(F.lit(_UPPER).alias("half"), upper.alias("value"))),
                      F.transform(balls, lambda v: F.struct(F.lit(_UPPER).alias("half"), v.alias("value"))))
    return fingerprints.select("fp", F.explode(values).alias("at")).select("fp", "at.half", "at.value")


def links(fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that join all fingerprints at two or fewer differing bits.

    ``fingerprints`` has distinct values in ``fp``.  Where table entries are
    crowded, a link may stand for two fingerprints with a common neighbour;
    every link connects fingerprints of one component, and none is missing.
    """
    table, lookups = _table(fingerprints), _lookups(fingerprints)
    full = stored(table.groupBy("half", "value").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > crowded).select("half", "value"))
    some_full = not full.isEmpty()
    sparse = table.join(full, ["half", "value"], "left_anti") if some_full else table
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    near = (lookups.withColumnRenamed("fp", "a").join(sparse.withColumnRenamed("fp", "b"), ["half", "value"])
            .where((F.col("a") != F.col("b")) & (distance <= MAX_BITS)).select("a", "b"))
    if some_full:
        members = lookups.join(full, ["half", "value"], "left_semi").select("fp").distinct()
        ball = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(bit).cast("long")) for bit in _BITS])
        around = members.select("fp", F.explode(ball).alias("centre"))
        least = around.groupBy("centre").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
        near = near.union(around.join(least, "centre").where(F.col("fp") != F.col("b")).select("fp", "b"))
    return near.distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, crowded: int = CROWDED) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose fingerprints are linked.

    Returns one row per input row: ``doc_id``, ``fp`` (the fingerprint as a
    signed integer) and ``component_id``, the smallest ``doc_id`` that can be
    reached through links of at most two differing bits, the row's own
    included.  Null texts count as empty.  Rows without an id are grouped like
    any other; their component is null if no member has an id.
    """
    marked = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")))
    groups = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = component_labels(links(groups.select("fp"), crowded)).withColumnRenamed("node", "fp")
    reached = groups.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = reached.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(reached.join(least, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")
