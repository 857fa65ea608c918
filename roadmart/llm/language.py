"""The language of a text, by error-correcting output codes.

Every language gets a codeword of bits, any two of them far apart.  For each bit
a linear classifier on byte n-grams predicts whether a text's language has it
set.  A text's language is the one whose codeword has the least weighted loss
against these predictions, so that a few wrong bits do no harm.  A bit
counts for a language as much as its classifier was right about that language in
training.  Where two languages are almost equally close, the text is marked as
ambiguous.

Classifiers are fitted to a bounded sample of documents from each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.text_features import blocks, mix

#: What a text without any letter is said to be.
UNDETERMINED = "und"

#: N-grams of two bytes up to this many are hashed into 2 ** BITS buckets.
MAX_NGRAM = 4
BITS = 12
#: Documents that the classifiers are fitted to: at most about this many, alike from each language.
MAX_TRAINING_ROWS = 4000
#: Two languages are ambiguous if the better one is less likely than this against the other.
SURE_FROM = 0.6

_SHARES = 1 << 30
#: Texts handled at a time.
_ROWS = 64

_byte = np.arange(256)
_is_letter = (_byte >= 128) | ((_byte | 32) >= ord("a")) & ((_byte | 32) <= ord("z"))
#: ASCII letters in lower case, bytes beyond ASCII as they are, all else as a blank.
_LETTERS = np.where(_is_letter, np.where(_byte < 128, _byte | 32, _byte), 32).astype(np.uint32)


def shares(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of every bucket among the n-grams of each text of a block, one row per text.

    N-grams reach from one word into the next; what isn't a letter counts as one blank.
    """
    letters = _LETTERS[data]
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    again = (letters[1:] == 32) & (letters[:-1] == 32) & (rows[1:] == rows[:-1])
    kept = ~np.append(np.zeros(1, bool), again)[:len(letters)]
    letters, rows = letters[kept], rows[kept]
    counts, gram = np.zeros((len(bounds) - 1) << BITS, np.int64), letters.astype(np.uint64)
    for size in range(2, MAX_NGRAM + 1):
        gram = (gram[:-1] << np.uint64(8)) | letters[size - 1:]
        inside = rows[size - 1:] == rows[:len(gram)]
        buckets = (mix(gram + np.uint64(size << 40)) >> np.uint64(64 - BITS)).astype(np.int64)
        counts += np.bincount((rows[:len(gram)][inside] << BITS) + buckets[inside], minlength=len(counts))
    counts = counts.reshape(-1, 1 << BITS).astype(np.float32)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def _shares_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """``shares`` of a column's texts, a few rows at a time."""
    for first, end, data, bounds in blocks(texts):
        for row in range(0, end - first, _ROWS):
            own = bounds[row:row + _ROWS + 1]
            yield shares(data[own[0]:own[-1]], own - own[0])


def codewords(languages: int) -> np.ndarray:
    """A codeword of -1 and 1 for each language, one row each.

    Up to five languages get all different ways to part them in two; more get
    the random code with the largest least distance among a few hundred.
    """
    if languages <= 5:
        parts = np.arange(1, 1 << max(languages - 1, 0))
        return np.where((parts >> np.arange(languages)[:, None]) & 1, 1, -1)
    random, best, distance = np.random.default_rng(1), None, -1
    for _ in range(300):
        code = random.choice([-1, 1], (languages, int(10 * np.ceil(np.log2(languages)))))
        code = code[:, np.abs(code.sum(0)) < languages]  # a bit that all share tells nothing
        least = (code.shape[1] - (code @ code.T - 2 * code.shape[1] * np.eye(languages)).max()) / 2
        if least > distance:
            best, distance = code, least
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords and bit weights, and a linear classifier for each bit."""

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def chances(self, bucket_shares: np.ndarray) -> np.ndarray:
        """How likely each language is by its codeword's loss, one row per text."""
        return _chances(bucket_shares @ self.weights + self.bias, self.code, self.trust)


def _chances(margins: np.ndarray, code: np.ndarray, trust: np.ndarray) -> np.ndarray:
    loss = np.logaddexp(0, -margins[:, None, :] * code)
    total = (loss * trust).sum(2) * code.shape[1]
    likely = np.exp(total.min(1, keepdims=True) - total)
    return likely / likely.sum(1, keepdims=True)


def fit(bucket_shares: np.ndarray, language: np.ndarray, passes: int = 150, penalty: float = 1e-4) -> LanguageModel:
    """Fit all bits' classifiers at once, by logistic regression with accelerated gradient steps."""
    names = sorted(set(language.tolist()))
    code = codewords(len(names))
    own = np.searchsorted(names, language)
    # Rare n-grams say as much as frequent ones.
    scale = 1 / np.sqrt(bucket_shares.mean(0) + 1e-6) if len(language) else np.ones(1 << BITS)
    scale = scale.astype(np.float32)
    x, target = bucket_shares * scale, code[own].astype(np.float32)
    importance = (1 / np.bincount(own)[own] / len(names)).astype(np.float32)[:, None] if len(names) else target
    weights = ahead = np.zeros((1 << BITS, code.shape[1]), np.float32)
    bias = bias_ahead = np.zeros(code.shape[1], np.float32)
    step = 4 / ((x * x).sum(1).max(initial=0) + 1)
    for i in range(passes if code.shape[1] else 0):
        pull = importance * target / (1 + np.exp(np.clip(target * (x @ ahead + bias_ahead), -30, 30)))
        new, new_bias = ahead + step * (x.T @ pull - penalty * ahead), bias_ahead + step * pull.sum(0)
        ahead, bias_ahead = new + i / (i + 3) * (new - weights), new_bias + i / (i + 3) * (new_bias - bias)
        weights, bias = new, new_bias
    right = (x @ weights + bias) * target > 0
    trust = np.array([right[own == i].mean(0) for i in range(len(names))]).reshape(code.shape) + 1e-3
    return LanguageModel(names, code, trust / np.maximum(trust.sum(1, keepdims=True), 1e-9), weights * scale[:, None], bias)


def train(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Fit the model to the documents (``doc_id``, ``text``, ``lang``) whose language is known.

    About ``max_rows`` are used at most, as many from each language as it has or as
    its part allows; a hash of their ids decides which.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    part = max_rows / max(len(counts), 1)
    limits = {lang: int(min(1.0, part / n) * _SHARES) for lang, n in counts.items()}

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for rows in _shares_of(texts) for row in rows.astype(np.float16)], pa.binary())

    if not limits:
        return fit(np.zeros((0, 1 << BITS), np.float32), np.zeros(0, str))
    limit = F.create_map(*[F.lit(v) for pair in limits.items() for v in pair])[F.col("lang")]
    rows = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)) < limit).select(packed("text").alias("shares"), "lang").toArrow()
    bucket_shares = np.array([np.frombuffer(r.as_py(), np.float16) for r in rows["shares"]], np.float32)
    return fit(bucket_shares.reshape(-1, 1 << BITS), np.array(rows["lang"].to_pylist(), str))


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Column with the language of each whole text.

    A struct of ``lang``, ``score`` (its chance, 0 to 1), ``second`` (the next
    likely language, if there is one) and ``ambiguous``.  Null texts and texts without
    any letter are ``und`` with score 0, and so are all if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, second: string, ambiguous: boolean>")
    def decoded(texts: pa.Array) -> pa.Array:
        model = shared.value
        chance = np.concatenate([np.zeros((0, len(model.languages))), *map(model.chances, _shares_of(texts))])
        order = np.argsort(-chance, axis=1, kind="stable")[:, :2]
        best = np.take_along_axis(chance, order, 1)
        names = np.array(model.languages, object)[order]
        second = names[:, 1] if len(model.languages) > 1 else np.full(len(names), None)
        return pa.StructArray.from_arrays(
            [pa.array(names[:, 0], pa.string()), pa.array(best[:, 0].astype(float)), pa.array(second, pa.string()),
             pa.array(best[:, 0] < SURE_FROM * best.sum(1))], ["lang", "score", "second", "ambiguous"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                       F.lit(None).cast("string").alias("second"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return nothing
    return F.when(F.col(text).rlike(r"\p{L}"), decoded(F.col(text))).otherwise(nothing)
