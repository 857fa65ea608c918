"""Text quality by a linear classifier on Naive Bayes features (NB-SVM).

Each text becomes a set of n-gram indicators, scaled by the log-ratio of how
often good and bad texts contain the n-gram.  A linear model with squared
hinge loss is fitted to these by dual coordinate descent.  Fitting uses a
bounded sample of the labelled documents; scoring covers every whole text and
needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.labelled import labelled_sample
from roadmart.llm.text_features import (WORDS_AND_SYMBOLS, blocks, distinct_buckets, pair_up, tokens)

#: N-grams are hashed into 2 ** BITS buckets.
BITS = 18
MAX_TRAINING_ROWS = 12_000

_SAME_AGAIN, _SAME_PAIR_AGAIN = np.uint64(7 << 55), np.uint64(3 << 55)


def ngram_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every token and token pair that a block's texts hold.

    Tokens are words and runs of symbols.  A token or pair that comes again at
    once counts as one feature "repetition", whichever word it is.
    """
    words, rows, _ = tokens(data, bounds, WORDS_AND_SYMBOLS)
    if len(words) < 2:
        return distinct_buckets(rows, words, BITS)
    pairs = pair_up(words[:-1], words[1:])
    again = np.zeros(len(pairs), bool)
    again[2:] = pairs[2:] == pairs[:-2]
    pairs[again] = _SAME_PAIR_AGAIN
    pairs[words[1:] == words[:-1]] = _SAME_AGAIN
    inside = rows[1:] == rows[:-1]
    return distinct_buckets(np.concatenate([rows, rows[1:][inside]]), np.concatenate([words, pairs[inside]]), BITS)


@dataclass(frozen=True)
class LinearModel:
    """weights and scale per bucket, and a bias; ``margins`` scores texts."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for first, end, data, bounds in blocks(texts):
            rows, buckets = ngram_buckets(data, bounds)
            ratio = self.ratios[buckets]
            length = np.sqrt(np.bincount(rows, ratio * ratio, end - first))
            dot = np.bincount(rows, ratio * self.weights[buckets], end - first)
            out[first:end] = dot / np.maximum(length, 1e-9)
        return out + self.bias


def log_count_ratios(features: list[np.ndarray], positive: np.ndarray) -> np.ndarray:
    """Smoothed log-ratio of each bucket's share among positive and negative texts."""
    def share(which: np.ndarray) -> np.ndarray:
        held = [features[i] for i in np.flatnonzero(which)]
        count = 1.0 + np.bincount(np.concatenate(held) if held else np.zeros(0, np.int64), minlength=1 << BITS)
        return np.log(count / count.sum())

    return share(positive) - share(~positive)


def fit(features: list[np.ndarray], positive: np.ndarray, penalty: float = 1.0, passes: int = 12,
        seed: int = 1) -> LinearModel:
    """Fit the classifier to texts given as arrays of distinct buckets.

    Without texts of both classes the model has no weights, and its bias says
    which class was seen (positive, if none was).
    """
    none = np.zeros(1 << BITS)
    if positive.all() or not positive.any():
        return LinearModel(none, none, 1.0 if positive.all() else -1.0)
    ratios = log_count_ratios(features, positive)
    values = [ratios[f] for f in features]
    values = [v / max(np.sqrt(v @ v), 1e-9) for v in values]
    sign = np.where(positive, 1.0, -1.0)
    # The rarer class weighs as much as the other; with squared hinge loss the
    # penalty appears on the dual problem's diagonal.
    diagonal = 0.5 / (penalty * np.where(positive, 1.0, positive.sum() / (~positive).sum()))
    weights, bias, dual = none.copy(), 0.0, np.zeros(len(features))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(features)):
            at, v = features[i], values[i]
            slope = sign[i] * (v @ weights[at] + bias) - 1.0 + dual[i] * diagonal[i]
            new = max(dual[i] - slope / ((v @ v) + 1.0 + diagonal[i]), 0.0)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[at] += step * v
                bias += step
                dual[i] = new
    return LinearModel(ratios, weights, float(bias))


def _bucket_lists(text: Column) -> Column:
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        out = []
        for first, end, data, bounds in blocks(texts):
            rows, buckets = ngram_buckets(data, bounds)
            ends = np.searchsorted(rows, np.arange(end - first + 1))
            out += [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
        return pa.array(out, pa.binary())

    return packed(text)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LinearModel:
    """Fit the classifier to documents whose ``labels.quality`` is known.

    At most about ``max_rows`` labelled documents are used.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    rows = sample.select(_bucket_lists(F.col("text")).alias("features"), "label").toArrow()
    features = [np.frombuffer(f.as_py(), np.int32) for f in rows["features"]]
    return fit(features, rows["label"].to_numpy() == 1)


def quality_score(docs: DataFrame, model: LinearModel, text: str = "text") -> Column:
    """Column with the chance (0 to 1) that a text is of good quality.

    Empty and null texts get the score of a text without any n-gram.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(1.0 / (1.0 + np.exp(-2.0 * shared.value.margins(texts))))

    return scores(F.col(text))
