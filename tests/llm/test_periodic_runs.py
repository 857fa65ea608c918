"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roadmart.llm import periodic_runs as pr


def all_runs(w):
    found, n = [], len(w)
    for p in range(1, n // pr.MIN_PERIODS + 1):
        i = 0
        while i + p < n:
            end = i
            while end + p < n and w[end] == w[end + p]:
                end += 1
            length = end - i + p
            shorter = any(all(w[k] == w[k + q] for k in range(i, i + length - q)) for q in range(1, p))
            if length >= max(pr.MIN_WORDS, pr.MIN_PERIODS * p) and not shorter:
                found.append((i, length, p))
            i = max(end, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


pieces = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 7)), max_size=6)


@settings(max_examples=400, deadline=None)
@given(pieces)
def test_equals_search_of_all_periods(parts):
    words = [w for piece, times in parts for w in piece * times]
    assert pr.runs_of(np.array(words, np.int64)) == all_runs(words)


def test_places_keep_order_in_many_chunks():
    numbers = np.random.default_rng(2).permutation(9000)[:6000].tolist()
    held = pr.Places(numbers[0])
    for n in numbers[1:]:
        held.add(n)
    assert list(held) == sorted(numbers) and len(held.chunks) > 2
    for n in sorted(set(range(9000)) - set(numbers))[::50]:
        assert held.around(n) == (max((m for m in numbers if m < n), default=None), min((m for m in numbers if m > n), default=None))


def test_long_unbroken_repetition():
    assert pr.runs_of(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]


def test_texts(spark, odd_documents, no_documents):
    song = "intro " + "na na hey " * 5 + "end"  # made up
    docs = spark.createDataFrame([(1, song), (2, "A a " * 3), (3, "ha " * 6), (4, None), (5, " \n")], "doc_id long, text string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", pr.periodic_runs("text").alias("found")).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 15, 3)] and tuple(found[1].strongest) == (1, 15, 3)
    assert found[1].collapsed == "intro na na hey end"
    assert found[2].runs == [] and found[2].strongest is None and found[2].collapsed == "A a A a A a"
    assert found[3].collapsed == "ha" and found[4].collapsed == found[5].collapsed == ""
    assert odd_documents.select(pr.periodic_runs("text").alias("f")).select("f.*").count() == odd_documents.count()
    assert no_documents.select(pr.periodic_runs("text")).count() == 0


def test_strongest_prefers_periods_then_place():
    assert pr.strongest([(0, 8, 2), (9, 13, 3), (30, 13, 3)]) == (9, 13, 3)
    assert pr.strongest([]) is None
