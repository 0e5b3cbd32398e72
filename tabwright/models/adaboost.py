"""AdaBoost on trees that grow from weight sums added up in Spark.

Features are cut into bins once and rows are held together in blocks. A row's
weight follows from the trees so far, so a pass works it out anew and nothing is
written between rounds. A stump takes one pass, a deeper tree one per level and one for its errors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.models.base import SupervisedSplit, add_up
from tabwright.models.boosting import GrowingTree, Tree, bin_edges, binned_blocks, with_values

BINS = 64
SETTLE_EVERY = 10  # rounds after which the rows' weights are stored


@dataclass
class StagedFitted:
    """Trees whose votes (``samme``) or values (``r2``) are combined by their weights."""

    models: list
    alphas: list
    task: str
    kind: str
    n_classes: int = 2

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """Votes per class, or the weighted median of the trees' values."""
        found = [t.value[t.node_of(x)] for t in self.models]
        if self.kind == "samme":
            votes = np.zeros((len(x), self.n_classes))
            for value, alpha in zip(found, self.alphas):
                votes[np.arange(len(x)), value.astype(int)] += alpha
            return votes
        values = np.stack(found, axis=1)
        order = values.argsort(axis=1, kind="stable")
        reached = np.array(self.alphas)[order].cumsum(axis=1)
        middle = (reached >= 0.5 * reached[:, -1:]).argmax(axis=1)
        return np.take_along_axis(values, np.take_along_axis(order, middle[:, None], 1), 1)

    def predict(self, df: DataFrame) -> DataFrame:
        fitted = self

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def outputs(x: pd.Series) -> pd.Series:
            return pd.Series(list(fitted.outputs(np.stack(x.to_numpy()).astype(float))) if len(x) else [], dtype=object)

        out = df.withColumn("__votes", outputs(vector_to_array("features")))
        if self.kind == "r2":
            return out.withColumn("prediction", F.col("__votes")[0]).drop("__votes")
        score = ((F.col("__votes")[1] - F.col("__votes")[0]) / F.lit(float(sum(self.alphas) or 1.0)) if self.n_classes == 2
                 else F.lit(None).cast("double"))
        return (out.withColumn("prediction", (F.array_position("__votes", F.array_max("__votes")) - 1).cast("double"))
                .withColumn("score", score).withColumn("proba", F.lit(None).cast("array<double>")).drop("__votes"))


def _add(rows: RDD, sums) -> np.ndarray:
    """``sums(x, y, logs)`` of all blocks added up: bins (a row per feature), targets and logs of the weights."""
    return add_up(rows.map(lambda block: sums(*block)))


def _start(split: SupervisedSplit) -> tuple[RDD, list[np.ndarray]]:
    data = split.train.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("y"), F.lit(1.0).alias("w"))
    edges = bin_edges(data, split.n_features, BINS)
    return binned_blocks(data, edges, np.zeros(1)).map(lambda b: (b.x, b.y, b.margin[:, 0])).persist(), edges


def _settle(rows: RDD, change) -> RDD:
    """Blocks whose weights have taken in ``change(x, y)``."""
    new = rows.map(lambda b: (b[0], b[1], b[2] + change(b[0], b[1]))).persist()
    new.count()
    rows.unpersist()
    return new


def _stump(sums: np.ndarray) -> tuple[Tree, float]:
    """The cut of least Gini impurity from weights per feature, bin and class, and the share of weight that it gets wrong."""
    total, low = sums[0].sum(axis=0), sums.cumsum(axis=1)[:, :-1]
    high = np.maximum(total - low, 0.0)
    part = lambda s: (s ** 2).sum(-1) / np.maximum(s.sum(-1), 1e-300)
    gain = np.where((low.sum(-1) > 1e-12 * total.sum()) & (high.sum(-1) > 1e-12 * total.sum()), part(low) + part(high) - part(total), 0.0)
    best = np.unravel_index(gain.argmax(), gain.shape) if gain.size else None
    if best is None or gain[best] <= 1e-12 * total.sum():
        return Tree(np.array([-1]), np.array([0]), np.array([-1]), np.array([float(total.argmax())])), 1 - total.max() / total.sum()
    sides = low[best], high[best]
    tree = Tree(np.array([best[0], -1, -1]), np.array([best[1], 0, 0]), np.array([1, -1, -1]),
                np.array([float(total.argmax()), *(float(s.argmax()) for s in sides)]))
    return tree, max(0.0, 1 - sum(s.max() for s in sides) / total.sum())


def adaboost_classifier(split: SupervisedSplit, n_estimators: int = 50, learning_rate: float = 1.0) -> StagedFitted:
    """SAMME over depth-1 trees; each round raises the weights of the rows that its tree gets wrong."""
    k, d = len(split.classes), split.n_features
    rows, edges = _start(split)
    trees, alphas, fresh = [], [], []

    def change(x, y, fresh):
        return sum((alpha * (t.value[t.node_of(x.T)] != y) for t, alpha in fresh), np.zeros(len(y)))

    shift = 0.0  # keeps the weights near 1
    for _ in range(n_estimators):
        def sums(x, y, logs, fresh=tuple(fresh), shift=shift):
            w, kind = np.exp(logs + change(x, y, fresh) - shift), y.astype(int)
            return np.stack([np.bincount(f.astype(int) * k + kind, w, BINS * k) for f in x]).reshape(d, BINS, k)

        found = _add(rows, sums)
        tree, err = _stump(found)
        if err > 1e-12 and err >= 1 - 1.0 / k:
            break
        trees.append(tree)
        if err <= 1e-12:
            alphas.append(1.0)
            break
        alphas.append(learning_rate * (math.log((1 - err) / err) + math.log(k - 1)))
        fresh.append((tree, alphas[-1]))
        shift += math.log1p(err * math.expm1(alphas[-1]))
        if len(fresh) == SETTLE_EVERY:
            rows, fresh = _settle(rows, lambda x, y, fresh=tuple(fresh): change(x, y, fresh)), []
    rows.unpersist()
    return StagedFitted(with_values(trees, edges), alphas, "classification", "samme", k)


def adaboost_regressor(split: SupervisedSplit, n_estimators: int = 50, learning_rate: float = 1.0,
                       max_depth: int = 3) -> StagedFitted:
    """AdaBoost.R2 with linear loss; prediction is the alpha-weighted median of the trees."""
    d = split.n_features
    rows, edges = _start(split)
    middle = float(split.train.agg(F.avg("label")).first()[0] or 0.0)  # sums about the mean lose no digits
    trees, alphas, fresh, shift = [], [], [], 0.0

    def change(x, y, fresh):
        return sum((step * (1 - np.abs(t.value[t.node_of(x.T)] - y) / most) for t, step, most in fresh), np.zeros(len(y)))

    for _ in range(n_estimators):
        growing = GrowingTree(1 << max_depth, max_depth, 1, 1)
        while nodes := growing.open_nodes():
            def sums(x, y, logs, part=growing.tree(), nodes=tuple(nodes), fresh=tuple(fresh), shift=shift):
                slots = np.full(len(part.left), -1)
                slots[list(nodes)] = np.arange(len(nodes))
                slot = slots[part.node_of(x.T)]
                inside = np.flatnonzero(slot >= 0)
                w = np.exp(logs + change(x, y, fresh) - shift)[inside]
                first, slope, out = slot[inside] * BINS, w * (y[inside] - middle), np.empty((len(nodes), d, BINS, 4))
                for f in range(d):
                    cells = first + x[f][inside]
                    for j, values in enumerate((None, w, slope)):
                        out[:, f, :, j] = np.bincount(cells, values, len(nodes) * BINS).reshape(-1, BINS)
                out[..., 3] = out[..., 1]
                return out

            for node, found in zip(nodes, _add(rows, sums)):
                growing.learn(node, found)
        tree = growing.finish(1.0)
        tree.value = tree.value + middle

        def errors(block, tree=tree, fresh=tuple(fresh), shift=shift):
            x, y, logs = block
            error, w = np.abs(tree.value[tree.node_of(x.T)] - y), np.exp(logs + change(x, y, fresh) - shift)
            return error.max(initial=0.0), float(w @ error), float(w.sum())

        most, wrong, total = add_up(rows.map(errors), lambda a, b: (max(a[0], b[0]), a[1] + b[1], a[2] + b[2]))
        loss = wrong / total / most if most else 0.0
        if loss >= 0.5 and trees:
            break
        trees.append(tree)
        if most == 0 or loss >= 0.5:
            alphas.append(1.0)
            break
        beta = loss / (1 - loss)
        alphas.append(learning_rate * math.log(1 / beta))
        fresh.append((tree, learning_rate * math.log(beta), most))
        # rows weigh about as much as before, and never so little that sums lose them
        shift += math.log(total / float(growing.totals[0][0])) + learning_rate * math.log(beta) * (1 - loss)
        if len(fresh) == SETTLE_EVERY:
            rows, fresh = _settle(rows, lambda x, y, fresh=tuple(fresh): change(x, y, fresh)), []
    rows.unpersist()
    return StagedFitted(with_values(trees, edges), alphas, "regression", "r2")
