"""A quality classifier learned from trusted good documents and unlabelled text.

No document has to be marked as bad. The unlabelled documents are a mixture of
good and bad ones; the share of good ones among them is estimated first. The classifier
then minimises the non-negative unbiased risk: the loss on unlabelled
documents taken as bad, less what the good ones among them add to it, never below zero.

Features are hashed word and character n-grams of the whole text. Null texts
count as empty; texts without words get the score of the classifier's bias.
Repeated rows are scored alike, each on its own. Columns other than key and text are not returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tabwright.llm import text_arrays as ta
from tabwright.session import ship_package

#: Trusted and unlabelled documents to learn from, at most. Their profiles (16 kB each) are held on the driver.
TRUSTED_ROWS, UNLABELLED_ROWS = 3000, 6000


@dataclass(frozen=True)
class PuClassifier:
    weights: np.ndarray
    bias: float
    prior: float  # estimated share of good documents among the unlabelled

    def score(self, profile: np.ndarray) -> np.ndarray:
        return _sigmoid(profile @ self.weights + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _descend(gradient, size: int, steps: int = 300, rate: float = 0.3) -> np.ndarray:
    """Adam from zero with a rate that falls to a tenth."""
    w, m, v = np.zeros((3, size), np.float32)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * 10 ** (-t / steps) * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return w


def _means(x: np.ndarray, z_part: np.ndarray) -> np.ndarray:
    """Gradient of the mean loss over rows ``x``, given each row's derivative; the last entry is the bias."""
    return np.append(z_part @ x, z_part.sum()) / np.float32(len(x))


def estimate_prior(good: np.ndarray, mixed: np.ndarray, confidence: float = 0.1) -> float:
    """The share of good documents in ``mixed``, from scores of both.

    Above a threshold that bad documents do not reach, ``mixed`` holds only its good ones, so the
    ratio of the shares above it is the answer. The threshold with the lowest upper bound is taken.
    """
    cuts = np.unique(good)
    above = lambda s: 1 - np.searchsorted(np.sort(s), cuts) / len(s)
    p, u = above(good), above(mixed)
    noise = np.sqrt(np.log(4 / confidence) / 2 / len(good)) + np.sqrt(np.log(4 / confidence) / 2 / len(mixed))
    best = int(np.argmin((u + noise) / p))
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float, penalty: float = 1e-3) -> np.ndarray:
    """Weights (the bias last) with the least non-negative unbiased risk."""

    def risk(w: np.ndarray) -> np.ndarray:
        zp, zu = good @ w[:-1] + w[-1], mixed @ w[:-1] + w[-1]
        p, u = _sigmoid(zp), _sigmoid(zu)
        bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        down = _means(mixed, u) - prior * _means(good, p)
        if bad < 0:  # fitted too closely: go back until the risk of the bad is a risk again
            return -down
        return prior * _means(good, p - 1) + down + penalty * w

    return _descend(risk, good.shape[1] + 1)


def learn(good: np.ndarray, mixed: np.ndarray) -> PuClassifier:
    """Fit on profiles of trusted and of unlabelled documents.

    The prior is first estimated by telling the two apart, then again with the scores of
    a classifier fitted with that first estimate, each time on rows it was not fitted
    on. The bias is set so that the estimated share of the unlabelled counts as good.
    """

    def apart(w: np.ndarray) -> np.ndarray:
        p, u = (_sigmoid(x[::2] @ w[:-1] + w[-1]) for x in (good, mixed))
        return _means(good[::2], p - 1) + _means(mixed[::2], u) + np.float32(0.01) * w

    w, prior = _descend(apart, good.shape[1] + 1, steps=100), 1.0
    for _ in range(2):  # each estimate errs upwards, so the lower one is nearer
        prior = min(prior, estimate_prior(*(x[1::2] @ w[:-1] for x in (good, mixed))))
        w = _fit(good[::2], mixed[::2], prior)
    w = _fit(good, mixed, prior)
    cut = np.quantile(mixed @ w[:-1], 1 - prior)
    return PuClassifier(w[:-1], float(-cut), prior)


def read_profiles(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame, trusted_rows: int, unlabelled_rows: int, *,
                  key: str = "doc_id", text: str = "text") -> pa.Table:
    """Profiles of the documents to learn from: the rows of either kind with the smallest hashes of their keys."""
    pick = lambda df, n, good: (df.where(F.col(key).isNotNull()).select(F.col(key).alias("k")).distinct()
                                .orderBy(F.xxhash64("k"), "k").limit(n).withColumn("good", F.lit(good)))
    chosen = pick(trusted, trusted_rows, True).union(pick(unlabelled, unlabelled_rows, False))
    rows = (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")
            .groupBy("k", "good").agg(F.min("t").alias("t")))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in ta.blocks(batch.column("t")):
                x = _profile(b)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("k").slice(b.first, len(x)), batch.column("good").slice(b.first, len(x)),
                     pa.array([row.tobytes() for row in x.astype(np.float16)], pa.binary())], ["k", "good", "x"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(profiles, f"k {kind}, good boolean, x binary").toArrow().sort_by([("k", "ascending"), ("good", "ascending")])


def fit_classifier(docs: DataFrame, trusted: DataFrame, unlabelled: DataFrame, *, key: str = "doc_id",
                   text: str = "text", trusted_rows: int = TRUSTED_ROWS,
                   unlabelled_rows: int = UNLABELLED_ROWS) -> PuClassifier:
    """Learn from the documents whose keys stand in ``trusted`` and ``unlabelled``.

    Of documents that repeat a key, the one with the smallest text is taken. With fewer
    than ten of one kind there is nothing to learn, and every text scores 0.5.
    """
    ship_package(docs.sparkSession)
    held = read_profiles(docs, trusted, unlabelled, trusted_rows, unlabelled_rows, key=key, text=text)
    good = held.column("good").to_numpy()
    x = np.frombuffer(b"".join(held.column("x").to_pylist()), np.float16).reshape(len(held), -1).astype(np.float32) if len(held) else np.zeros((0, 1))
    if min(good.sum(), (~good).sum()) < 10:
        return PuClassifier(np.zeros(ta.PROFILE_SIZE, np.float32), 0.0, 0.5)
    return learn(x[good], x[~good])


def _profile(b: ta.Block) -> np.ndarray:
    words = ta.find_words(b.data, b.bounds)
    return ta.ngram_profile(b.data, b.bounds, words, ta.SpanHasher(b.data)(words.start, words.end))


def score_documents(docs: DataFrame, model: PuClassifier, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key and ``score``, the probability that it is good."""
    ship_package(docs.sparkSession)
    shared, kind = docs.sparkSession.sparkContext.broadcast(model), docs.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in ta.blocks(batch.column("t")):
                found = shared.value.score(_profile(b)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column("k").slice(b.first, len(found)), pa.array(found)], ["k", "score"])

    return (docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
            .mapInArrow(score, f"k {kind}, score double").withColumnRenamed("k", key))
