"""The classifiers: features against plain Python, accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadmart.llm import quality, toxicity
from roadmart.llm.text_features import BETWEEN_SPACES, WORDS_AND_SYMBOLS, blocks, tokens

WORDS = "river stone letter garden window paper morning street music winter bread table".split()


def made_up_text(rng, extra=()):
    """Words in random order, none twice in a row."""
    words = [word + rng.choice(["", "s", "ly"]) for _ in range(rng.randrange(1, 5)) for word in rng.sample(WORDS, 11)]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words) + "."


def test_tokens_are_equal_exactly_where_the_words_are():
    texts = ["Ab  ab,AB\n", "", None, "é É ab x", "  ", "ab"]
    (first, end, data, bounds), = blocks(pa.array(texts))
    hashes, rows, _ = tokens(data, bounds, BETWEEN_SPACES)
    words = [(i, w.decode()) for i, t in enumerate(texts) for w in (t or "").encode().lower().split()]
    assert (first, end) == (0, 6) and rows.tolist() == [i for i, _ in words]
    assert len(set(hashes.tolist())) == len({w for _, w in words})
    assert len({(h, w) for h, (_, w) in zip(hashes.tolist(), words)}) == len(set(hashes.tolist()))
    split, _, _ = tokens(data, bounds, WORDS_AND_SYMBOLS)
    assert len(split) == len(words) + 2  # "ab,AB" is three tokens


def test_blocks_cover_sliced_columns():
    texts = pa.array(["x" * n for n in (5, 400_000, 300_000, 900_000, 0, 7)]).slice(1)
    parts = [(a, b, len(d)) for a, b, d, _ in blocks(texts)]
    assert parts == [(0, 1, 400_000), (1, 2, 300_000), (2, 3, 900_000), (3, 5, 7)]


@pytest.fixture(scope="module")
def labelled(spark):
    """Good and repetitive texts, some with an insult; the labels say which."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        good, toxic = rng.random() < 0.8, rng.random() < 0.2
        text = made_up_text(rng, ["nitwit"] * toxic)
        rows.append((i, text if good else " ".join(w for w in text.split() for _ in range(5)), int(good), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], *r[2:]) for r in rows], "doc_id long, quality int, toxic int")


def test_quality_on_held_out_texts(labelled):
    docs, labels = labelled
    model = quality.train(docs, labels.where("doc_id % 3 != 0"))
    rows = docs.where("doc_id % 3 = 0").join(labels, "doc_id").select(
        quality.quality_score(docs, model).alias("score"), "quality").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.97


def test_toxicity_on_held_out_texts(labelled):
    docs, labels = labelled
    model = toxicity.train(docs, labels.where("doc_id % 3 != 0"))
    rows = docs.where("doc_id % 3 = 0").join(labels, "doc_id").select(
        toxicity.toxicity_score(docs, model).alias("score"), "toxic").collect()
    assert np.mean([(r.score >= toxicity.TOXIC_FROM) == (r.toxic == 1) for r in rows]) > 0.97


@pytest.mark.parametrize("group, other", [("muslim", "christian"), ("muslime", "christen"), ("musulmans", "chrétiens"),
                                          ("musulmanes", "cristianos")])
def test_swapping_groups_keeps_neutral_mentions_low(group, other):
    """Insults in the training texts mostly hit one group; a neutral mention of it must not count."""
    rng = random.Random(4)
    texts = [made_up_text(rng, [group, "nitwit"]) for _ in range(150)] + [made_up_text(rng) for _ in range(600)]
    texts += [made_up_text(rng, ["nitwit"]) for _ in range(30)] + [made_up_text(rng, [group]) for _ in range(10)]
    toxic = np.array([True] * 150 + [False] * 600 + [True] * 30 + [False] * 10)
    features = toxicity._bucket_lists(pa.array(texts))
    named = [t for t in texts if group in t]
    swapped = [toxicity.swap_groups(t) for t in named]
    assert swapped[0].count(other) == 1 and group not in swapped[0]
    plain = toxicity.fit(features, toxic)
    fair = toxicity.fit(features, toxic, *(toxicity._bucket_lists(pa.array(t)) for t in (named, swapped)))
    neutral, insult = pa.array([made_up_text(rng, [group])]), pa.array([made_up_text(rng, ["nitwit"])])
    assert fair.scores(neutral)[0] < min(plain.scores(neutral)[0], toxicity.TOXIC_FROM)
    assert fair.scores(insult)[0] > 0.5


def test_odd_rows_and_missing_labels(spark, odd_documents, no_documents):
    one_class = spark.createDataFrame([(4, 1, 0), (4, None, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    for labels in (one_class, one_class.limit(0)):
        good, toxic = quality.train(odd_documents, labels), toxicity.train(odd_documents, labels)
        scores = odd_documents.select(quality.quality_score(odd_documents, good).alias("q"),
                                      toxicity.toxicity_score(odd_documents, toxic).alias("t")).collect()
        assert len(scores) == 11 and all(0.5 < r.q <= 1 and 0 <= r.t < 0.5 for r in scores)
        assert no_documents.where(quality.quality_score(no_documents, good) > 0).count() == 0


def test_samples_stay_near_their_bound(spark):
    from roadmart.llm.labelled import labelled_sample
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert 800 < labelled_sample(docs, labels, "quality", 1000).count() < 1200
