"""Repeated passages against plain comparisons of all texts."""

from __future__ import annotations

import random
from itertools import combinations

from roadmart.llm import paragraph_dedup


def random_text(rng, n):
    return " ".join(rng.choice("lake tree cloud sand fire road night song".split()) + str(rng.randrange(40)) for _ in range(n))


def covered_words(found):
    covered = {}
    for r in found:
        covered.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.words))
    return covered


def passages_of(spark, texts):
    return paragraph_dedup.repeated_paragraphs(spark.createDataFrame(texts, "doc_id long, text string")).collect()


def test_shared_passages_are_found_anywhere_in_a_text(spark):
    rng = random.Random(5)
    passages = [random_text(rng, 51) for _ in range(12)]
    docs, holders = [], {}
    for i in range(60):
        passage = passages[i % 12] if i < 48 else ""
        docs.append((i, f"{random_text(rng, rng.randrange(80))} {passage}\n{random_text(rng, rng.randrange(80))}"))
        holders.setdefault(i % 12 if i < 48 else -i, set()).add(i)
    found = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(48))
    groups = {}
    for r in found:
        groups.setdefault(r.component, []).append(r)
    for rows in groups.values():
        assert any({r.doc_id for r in rows} <= own for own in holders.values())
        assert [r.doc_id for r in rows if r.kept] == [min(r.doc_id for r in rows)]
        assert {r.copies for r in rows} == {len(rows)}
    together = [{r.doc_id for r in rows} for rows in groups.values()]
    assert all(holders[i] in together for i in range(12))


def test_every_word_of_a_repeated_passage_is_reported(spark):
    rng = random.Random(7)
    docs, places = [], {}
    for i, size in enumerate([51, 52, 60, 100, 100, 230, 500, 500]):
        passage = random_text(rng, size)
        for doc_id in (2 * i, 2 * i + 1):
            before = rng.randrange(90)
            docs.append((doc_id, f"{random_text(rng, before)} x{doc_id} {passage} y{doc_id} {random_text(rng, 70)}"))
            places[doc_id] = set(range(before + 1, before + 1 + size))
    for doc_id, size in enumerate(range(16, 46), 100):  # whole texts
        text = random_text(rng, size)
        docs += [(doc_id, text), (doc_id + 100, text)]
        places[doc_id] = places[doc_id + 100] = set(range(size))
    covered = {doc_id: set() for doc_id in places}
    for r in paragraph_dedup.repeated_paragraphs(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        covered[r.doc_id] |= set(range(r.first_word, r.first_word + r.words))
    assert covered == places


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_copies_of_whole_texts_are_found(spark):
    """Of all pairs with 0.8 of their shingles in common, at least 0.9 share a component."""
    rng = random.Random(8)
    texts = []
    for _ in range(250):
        words = random_text(rng, rng.choice([6, 12, 20, 30, 50, 90, 200, 600])).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(1, 1 + max(1, len(words) // 40))):
            i = rng.randrange(len(words))
            words[i:i + rng.randrange(2)] = [f"new{rng.randrange(10 ** 6)}"][:rng.randrange(2)]
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    near = [(a, b) for a, b in combinations(range(len(texts)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    components = {}
    for r in passages_of(spark, list(enumerate(texts))):
        components.setdefault(r.doc_id, set()).add(r.component)
    found = [bool(components.get(a, set()) & components.get(b, set())) for a, b in near]
    assert len(near) > 150 and sum(found) >= 0.9 * len(found)


def test_recall_of_short_passages(spark):
    rng = random.Random(9)
    docs, sizes = [], {}
    for i in range(400):
        size = (16, 20, 25, 30)[i % 4]
        passage = random_text(rng, size)
        sizes.setdefault(size, set()).add(2 * i)
        docs += [(j, f"{random_text(rng, rng.randrange(20, 90))} {passage} {random_text(rng, 60)}") for j in (2 * i, 2 * i + 1)]
    covered = covered_words(passages_of(spark, docs))
    found = {size: sum(i in covered and i + 1 in covered for i in ids) / len(ids) for size, ids in sizes.items()}
    assert found[30] == 1 and found[25] >= 0.75 and found[20] >= 0.35, found


def test_passages_with_changed_words_stay_whole(spark):
    rng = random.Random(10)
    words = random_text(rng, 150).split()
    changed = words[:70] + ["other"] + words[71:]
    found = passages_of(spark, [(1, " ".join(words)), (2, " ".join(changed))])
    assert [(r.doc_id, r.first_word, r.words, r.kept) for r in sorted(found)] == [(1, 0, 150, True), (2, 0, 150, False)]
    assert round(min(r.similarity for r in found), 9) == round(len(shingles(" ".join(words)) & shingles(" ".join(changed)))
                                                              / len(shingles(" ".join(words)) | shingles(" ".join(changed))), 9)


def test_repeats_within_one_document(spark):
    rng = random.Random(11)
    passage = random_text(rng, 40)
    found = passages_of(spark, [(1, f"{passage} a b c {passage} d"), (2, "ha " * 3000)])
    assert [(r.first_word, r.words, r.kept) for r in sorted(found) if r.doc_id == 1] == [(0, 40, True), (43, 40, False)]
    assert len(covered_words(found)[2]) == 3000 and len(found) < 1000


def test_passages_of_odd_rows(odd_documents, no_documents):
    found = paragraph_dedup.repeated_paragraphs(odd_documents).collect()
    assert {r.doc_id for r in found} == {7, 8} and {r.doc_id for r in found if r.kept} == {7}
    assert paragraph_dedup.repeated_paragraphs(no_documents).count() == 0
