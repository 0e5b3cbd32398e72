"""Quality rules for documents: plain text statistics, then a learned and calibrated verdict.

A logistic regression over hashed word and character n-grams is trained on
labelled rows with Spark ML, its scores are turned into probabilities on rows
it was not trained on, and whole texts are scored in Arrow batches against
fixed thresholds.

Null texts count as empty. A text with fewer than ``MIN_WORDS`` words fails,
so empty ones do. Repeated rows are judged alike, each on its own. Extra
columns are ignored by :func:`judge` and passed through by :func:`keep_good`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from tabwright.llm import text_arrays as ta
from tabwright.session import ship_package

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_PROBABILITY = 0.5
#: Labelled rows used for training and calibration, at most.
FIT_ROWS = 4000

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-gram profile, and the scale and shift that make its scores probabilities."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def probability(self, profile: np.ndarray) -> np.ndarray:
        z = self.scale * (profile @ self.weights + self.bias) + self.shift
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def count_repeats(span: ta.SpanHasher, data: np.ndarray, bounds: np.ndarray, words: ta.Words,
                  word_hash: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word that equal an earlier line; words inside windows that occur twice or more."""
    n = len(bounds) - 1
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    start = start[start < len(data)]
    owner = np.searchsorted(bounds, start, "right") - 1
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, start)]
    end = np.minimum(next_break, bounds[owner + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, owner = start[filled], end[filled], owner[filled]
    keys = span(start, end) + ta.mix(owner.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    dup_lines = np.bincount(owner[later], minlength=n)

    runs, at = ta.windows(word_hash, words.first, REPEAT_WINDOW)
    owner = ta.text_of(words.first)
    again = at[ta.repeated(runs + ta.mix(owner[at].astype(np.uint64)))]
    cover = np.zeros(len(word_hash) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    return dup_lines, ta.per_text(np.cumsum(cover)[:-1] > 0, words.first)


def text_report(column: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    """The statistics, probability and verdicts of every text of an Arrow column."""
    parts = []
    for block in ta.blocks(column):
        data, bounds = block.data, block.bounds
        words, span = ta.find_words(data, bounds), ta.SpanHasher(data)
        word_hash = span(words.start, words.end)
        counts = np.diff(words.first)
        dup_lines, repeat_words = count_repeats(span, data, bounds, words, word_hash)
        failed = (counts < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_PERCENT * counts)
        p = model.probability(ta.ngram_profile(data, bounds, words, word_hash))
        parts.append({"n_words": counts,
                      "word_chars": ta.per_text(((data & 0xC0) != 0x80) & ~ta.IS_SPACE[data], bounds),
                      "n_symbols": ta.per_text(IS_SYMBOL[data], bounds), "n_dup_lines": dup_lines,
                      "n_repeat_words": repeat_words, "base_failed": failed,
                      "kept": ~failed & (p >= MIN_PROBABILITY), "probability": p.astype(np.float64)})
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                      label: str = "quality", max_rows: int = FIT_ROWS) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their key.

    Rows without a key or label are left out, as are keys with contradicting
    labels; of documents that repeat a key, the one with the smallest text counts. A fifth of the rows is held back from training and calibrates the
    probabilities. Where all labels agree, or none exist, the model gives every
    text that label's probability (1 without labels).
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("k")).agg(F.min(label).alias("y"), F.max(label).alias("y2"))
              .where("y = y2").select("k", F.col("y").cast("double").alias("y"), F.xxhash64("k").alias("h"))
              .orderBy("h", "k").limit(max_rows))
    rows = (docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
            .join(F.broadcast(chosen), "k").groupBy("k", "y", "h").agg(F.min("t").alias("t"))
            .select("y", (F.pmod("h", F.lit(5)) == 0).alias("held"), "t"))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in ta.blocks(batch.column("t")):
                words = ta.find_words(b.data, b.bounds)
                x = ta.ngram_profile(b.data, b.bounds, words, ta.SpanHasher(b.data)(words.start, words.end))
                part = batch.slice(b.first, len(x))
                flat = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
                yield pa.RecordBatch.from_arrays([part.column("y"), part.column("held"), flat], ["y", "held", "x"])

    data = (rows.mapInArrow(profiles, "y double, held boolean, x array<float>")
            .select("y", "held", array_to_vector("x").alias("features")).persist())
    try:
        seen = {r["y"]: r["n"] for r in data.where("not held").groupBy("y").agg(F.count("*").alias("n")).collect()}
        size = ta.PROFILE_SIZE
        if len(seen) < 2:
            return QualityModel(np.zeros(size, np.float32), 50.0 if seen.get(1.0, not seen) else -50.0)
        fit = LogisticRegression(labelCol="y", regParam=1e-5, standardization=False, maxIter=60).fit(
            data.where("not held"))
        weights = fit.coefficients.toArray().astype(np.float32)
        held = (fit.transform(data.where("held"))
                .select("y", vector_to_array("rawPrediction")[1].alias("z")).collect())
    finally:
        data.unpersist()
    scale, shift = calibrate(np.array([r["z"] for r in held]), np.array([r["y"] for r in held]))
    return QualityModel(weights, float(fit.intercept), scale, shift)


def calibrate(z: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Scale and shift of Platt's method: the best probabilities for scores ``z`` of labels ``y``.

    Targets are drawn in from 0 and 1 by the number of rows behind them, so a
    perfect separation still gives finite values. Too few rows leave the scores as they are.
    """
    up, down = int((y == 1).sum()), int((y != 1).sum())
    if not up or not down:
        return 1.0, 0.0
    target = np.where(y == 1, (up + 1) / (up + 2), 1 / (down + 2))
    spread = max(float(np.abs(z).max()), 1e-9)
    x = np.stack([z / spread, np.ones_like(z)], 1)
    w = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        w = w - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-6 * w), -5, 5)
    return (float(w[0] / spread), float(w[1])) if w[0] > 0 else (1.0, 0.0)


def judge(docs: DataFrame, model: QualityModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, text statistics, ``base_failed``, ``kept`` and ``probability``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = text_report(batch.column("t"), shared.value)
                yield pa.RecordBatch.from_arrays([batch.column("k"), *map(pa.array, found.values())],
                                                 ["k", *found])

    out = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(
        report, f"k {kind}, {STATISTICS}, base_failed boolean, kept boolean, probability double")
    return out.withColumnRenamed("k", key)


def keep_good(docs: DataFrame, model: QualityModel, *, text: str = "text") -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(text_report(batch.column(at), shared.value)["kept"]))

    return docs.mapInArrow(good, docs.schema)
