"""SimHash groups, fingerprints and shared passages against plain Python."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from roadmart.llm import edited_copies, fingerprints, simhash


def plain_simhash(text):
    words = [w.lower() for w in text.encode().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(values, near):
    """Smallest member reachable from each value, by repeated merging."""
    group = {v: {v} for v in values}
    for a, b in combinations(group, 2):
        if near(a, b) and group[a] is not group[b]:
            joined = group[a] | group[b]
            for v in joined:
                group[v] = joined
    return {v: min(g) for v, g in group.items()}


def random_text(rng, n):
    return " ".join(rng.choice("lake tree cloud sand fire road night song".split()) + str(rng.randrange(40)) for _ in range(n))


def test_fingerprints_follow_the_definition(spark):
    rng = random.Random(1)
    texts = ["", "  ", "One", "one TWO", "Ça va\tbien\x0b déjà  x", "a b c a b c a b c"] + [random_text(rng, n) for n in (3, 4, 90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("text", simhash.fingerprint_column(F.col("text")).alias("fp")).collect()
    assert [r.fp for r in rows] == [plain_simhash(r.text) for r in rows]
    assert plain_simhash("one two") == spark.sql("select xxhash64('one two')").first()[0]


def clustered_fingerprints():
    """Fingerprints around a few centres: chains, dense balls, and loose ones."""
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)}
    for _ in range(4):
        at = rng.getrandbits(64)
        for _ in range(60):
            at ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64)) | (rng.random() < 0.1) << rng.randrange(64)
            values.add(at)
    centre = rng.getrandbits(64)
    values |= {centre ^ (1 << a) ^ (1 << b) for a in range(0, 64, 5) for b in range(0, 64, 7)}
    return [v - (1 << 64) if v >> 63 else v for v in values]


def test_links_reach_all_near_fingerprints_whatever_is_crowded(spark):
    values = clustered_fingerprints()
    expected = plain_groups(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    for crowded in (simhash.CROWDED, 3, 0):
        linked = simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), crowded).collect()
        found = dict.fromkeys(values)
        pairs = {(r.a, r.b) for r in linked} | {(r.b, r.a) for r in linked}
        assert plain_groups(values, lambda a, b: (a, b) in pairs) == expected and found


def test_near_duplicate_groups(spark, odd_documents, no_documents):
    rows = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_documents).collect()}
    assert rows == {(1, 1), (2, 1), (3, 1), (None, 1), (4, 4), (None, None), (7, 7), (8, 7), (9, 9)}
    assert simhash.near_duplicates(odd_documents).count() == odd_documents.count()
    assert simhash.near_duplicates(no_documents).count() == 0


def test_likeness_estimates_shared_shingles():
    rng = random.Random(3)
    words = random_text(rng, 900).split()
    for shared in (0, 300, 600, 900):
        other = words[:shared] + random_text(rng, 900 - shared).split()
        a, b = fingerprints.fingerprints(pa.array([" ".join(words), " ".join(other)]))
        own, theirs = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (words, other))
        assert abs(fingerprints.likeness(a, b) - len(own & theirs) / len(own | theirs)) < 0.1
    one, same, short, empty, null = fingerprints.fingerprints(pa.array(["a b", "a  b", "c", "", None]))
    assert one == same and one != short and empty == null == fingerprints.EMPTY
    assert fingerprints.likeness(one, empty) == 0 and fingerprints.likeness(empty, null) == 1


def test_every_document_meets_the_next_one(spark):
    rng = random.Random(4)
    docs = {i: random_text(rng, rng.randrange(0, 40)) for i in rng.sample(range(1000), 57)}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    order = sorted(docs, reverse=True)
    for ranges in (1, 7, 200):
        rows = edited_copies.compare_with_edited(frame, ranges).collect()
        assert sorted(r.doc_id for r in rows) == sorted(docs)
        for r in rows:
            text, following = docs[r.doc_id], docs[order[(order.index(r.doc_id) + 1) % len(order)]]
            cut = len(text) // 3
            copy = text[:len(text) - cut] + following[:cut]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(copy.encode()).hexdigest())
            marks = fingerprints.fingerprints(pa.array([text, copy, following]))
            assert [r.fingerprint, r.edited_fingerprint] == marks[:2]
            assert r.near_next == fingerprints.likeness(marks[0], marks[2])


def test_edited_copies_of_odd_rows(spark, odd_documents, no_documents):
    rows = edited_copies.compare_with_edited(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.near_next <= 1 for r in rows)
    alone = edited_copies.compare_with_edited(odd_documents.where("doc_id = 9")).collect()
    assert [r.near_next for r in alone] == [1.0]
    assert edited_copies.compare_with_edited(no_documents).count() == 0
