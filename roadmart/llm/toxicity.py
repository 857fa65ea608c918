"""Toxic texts by a classifier that ignores which group a sentence names.

A logistic regression on the words of labelled documents tends to learn that
the name of an often insulted group is itself toxic.  To prevent that, every
labelled sentence that names a group is copied with another group's name in
its place, and the fit is penalised for each change this makes to the score.
Fitting uses a bounded sample of the labelled documents; scoring covers every
whole text and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.labelled import labelled_sample
from roadmart.llm.text_features import WORDS_AND_SYMBOLS, blocks, distinct_buckets, tokens

BITS = 18
#: A word counts as a whole and, if longer, by its first bytes as well, which
#: finds inflected and compound forms.
STEM_BYTES = 4
MAX_TRAINING_ROWS = 20_000
TOXIC_FROM = 0.3

#: Names that may stand in for each other in a sentence.
GROUPS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "foreigners", "locals"), ("immigrant", "refugee", "foreigner", "local"),
    ("deaf", "blind", "disabled", "old", "young"),
    # German
    ("muslime", "christen", "juden", "buddhisten", "atheisten", "katholiken"), ("frauen", "männer"), ("frau", "mann"),
    ("mädchen", "jungen"), ("schwule", "lesben", "heterosexuelle"), ("flüchtlinge", "migranten", "einheimische"),
    ("türken", "polen", "russen", "araber", "deutsche"), ("schwarze", "weiße"),
    # French
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "catholiques"), ("femmes", "hommes"), ("femme", "homme"),
    ("filles", "garçons"), ("homosexuels", "lesbiennes", "bisexuels"), ("immigrés", "réfugiés", "voisins"),
    ("arabes", "turcs", "polonais", "africains", "français"), ("noirs", "blancs"),
    # Spanish
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "católicos"), ("mujeres", "hombres"), ("mujer", "hombre"),
    ("chicas", "chicos"), ("homosexuales", "lesbianas", "bisexuales"), ("inmigrantes", "refugiados", "vecinos"),
    ("gitanos", "moros", "rumanos", "africanos", "españoles"), ("negros", "blancos"),
)


def group_pattern(groups: Sequence[Sequence[str]] = GROUPS) -> str:
    return r"(?i)\b(?:" + "|".join(re.escape(name) for names in groups for name in names) + r")\b"


def swap_groups(sentence: str, groups: Sequence[Sequence[str]] = GROUPS) -> str:
    """``sentence`` with each group's name replaced by the next one of its kind."""
    following = {name: names[(i + 1) % len(names)] for names in groups for i, name in enumerate(names)}
    return re.sub(group_pattern(groups), lambda m: following[m[0].lower()], sentence)


def word_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word and word beginning in a block's texts."""
    words, rows, stems = tokens(data, bounds, WORDS_AND_SYMBOLS, STEM_BYTES)
    longer = stems != 0
    return distinct_buckets(np.concatenate([rows, rows[longer]]), np.concatenate([words, stems[longer]]), BITS)


def _bucket_lists(texts: pa.Array) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for first, end, data, bounds in blocks(texts):
        rows, buckets = word_buckets(data, bounds)
        ends = np.searchsorted(rows, np.arange(end - first + 1))
        out += [buckets[a:b].astype(np.int32) for a, b in zip(ends, ends[1:])]
    return out


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for first, end, data, bounds in blocks(texts):
            rows, buckets = word_buckets(data, bounds)
            out[first:end] = np.bincount(rows, self.weights[buckets], end - first)
        return 1.0 / (1.0 + np.exp(-np.clip(out + self.bias, -30.0, 30.0)))


def _flat(features: Sequence[np.ndarray], kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    buckets = np.concatenate([*features, np.zeros(0, np.int32)]).astype(np.int64)
    return rows[kept[buckets]], buckets[kept[buckets]]


def fit(features: Sequence[np.ndarray], toxic: np.ndarray, named: Sequence[np.ndarray] = (),
        swapped: Sequence[np.ndarray] = (), swap_penalty: float = 10.0, steps: int = 200) -> ToxicityModel:
    """Fit to texts given as distinct buckets, by gradient steps of adaptive size.

    ``named`` and ``swapped`` are the same sentences before and after the swap
    of group names; the mean square of their score differences counts
    ``swap_penalty`` times.  Only words clearly more or less common in toxic
    texts get a weight.  If no text or no class but one was seen, all scores
    are near that class's share.
    """
    size, n = 1 << BITS, len(features)
    weights = np.zeros(size)
    share = (toxic.sum() + 0.5) / (n + 1.0) if n else 0.01
    bias = float(np.log(share / (1.0 - share)))
    if not n or toxic.all() or not toxic.any():
        return ToxicityModel(weights, bias)
    rows, buckets = _flat(features, np.ones(size, bool))
    held, held_toxic = np.bincount(buckets, minlength=size), np.bincount(buckets, toxic[rows], size)
    surplus = (held_toxic - held * share) / np.sqrt(held * share * (1.0 - share) + 1e-9)
    kept = (np.abs(surplus) >= 4.0) & (held >= 3)
    rows, buckets = _flat(features, kept)
    before, after = _flat(named, kept), _flat(swapped, kept)
    squares, bias_square = np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        margin = np.bincount(rows, weights[buckets], n) + bias
        error = (1.0 / (1.0 + np.exp(-np.clip(margin, -30.0, 30.0))) - toxic) / n
        slope = np.bincount(buckets, error[rows], size) + 1e-5 * weights
        if len(named):
            change = (np.bincount(before[0], weights[before[1]], len(named))
                      - np.bincount(after[0], weights[after[1]], len(named))) * (2.0 * swap_penalty / len(named))
            slope += np.bincount(before[1], change[before[0]], size) - np.bincount(after[1], change[after[0]], size)
        squares += slope * slope
        weights -= 0.5 * slope / np.sqrt(squares)
        bias_square += error.sum() ** 2
        bias -= 0.5 * error.sum() / np.sqrt(bias_square)
    return ToxicityModel(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
          groups: Sequence[Sequence[str]] = GROUPS) -> ToxicityModel:
    """Fit the classifier to documents whose ``labels.toxic`` is known.

    At most about ``max_rows`` labelled documents are used.
    """
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([f.tobytes() for f in _bucket_lists(texts)], pa.binary())

    sample = labelled_sample(docs, labels, "toxic", max_rows)
    sentences = F.filter(F.split(F.coalesce("text", F.lit("")), r"[.!?\n]+"), lambda s: s.rlike(group_pattern(groups)))
    table = sample.select(packed("text").alias("features"), "label", sentences.alias("named")).toArrow()
    named = pa.array([s for found in table["named"].to_pylist() for s in found or ()], pa.string())
    swapped = pa.array([swap_groups(s, groups) for s in named.to_pylist()], pa.string())
    return fit([np.frombuffer(f.as_py(), np.int32) for f in table["features"]], table["label"].to_numpy() == 1,
               _bucket_lists(named), _bucket_lists(swapped))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Column with the chance (0 to 1) that a text is toxic.

    Empty and null texts get the score of a text without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return scores(F.col(text))
