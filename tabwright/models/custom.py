"""Learners MLlib lacks, written as Spark jobs.

* k nearest neighbours: exact neighbour search over space cells, then a grouped vote or mean.
* Kernel SVC / SVR: random Fourier features of the RBF kernel (computed in
  Arrow batches), then a linear model on them.
* Multilayer perceptron: each round trains blocks of rows, chosen by key hash,
  from shared weights; Spark averages the results. Early stopping on a held-out tenth.
* Extremely randomised trees: all trees grow together, level by level; rows
  stay in Spark, which adds up what each random cut sends to its left side.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import classification as MC
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.columns import row_hash
from tabwright.models import neighbors as NB
from tabwright.models.base import SupervisedSplit, add_up
from tabwright.session import materialize

SEED = 42
NODE_SUMS = 4_000_000  # sums that a task holds while a level of trees grows
SVR_ROWS = 1000  # rows whose kernel features are held at once
MLP_BLOCK = 5000  # rows that a network learns from between two averages


def _arr(df: DataFrame) -> DataFrame:
    return df.withColumn("x", vector_to_array(F.col("features")))


def _proba_to_outputs(df: DataFrame, proba: Column, binary: bool) -> DataFrame:
    pred = F.array_position(proba, F.array_max(proba)) - 1
    return df.withColumn("proba", proba).withColumn("prediction", pred.cast("double")).withColumn(
        "score", proba[1] if binary else F.lit(None).cast("double"))


# ---------------------------------------------------------------- k nearest neighbours

@dataclass
class KnnFitted:
    train: DataFrame
    key_cols: list[str]
    k: int
    n_classes: int | None

    def _with_id(self, df: DataFrame, name: str) -> DataFrame:
        return _arr(df).withColumn(name, row_hash("row-id", self.key_cols))

    def predict(self, df: DataFrame) -> DataFrame:
        refs, qs = self._with_id(self.train, "__rid"), self._with_id(df, "__qid")
        nb = NB.knn(qs, "__qid", "x", refs, "__rid", "x", self.k, payload="label")
        if self.n_classes is None:
            agg = nb.groupBy("qid").agg(F.avg("payload").alias("prediction"))
            return qs.join(agg, qs["__qid"] == agg["qid"], "left").drop("qid", "__qid", "x")
        votes = nb.groupBy("qid", "payload").agg(F.count(F.lit(1)).alias("v"))
        best = votes.groupBy("qid").agg(F.min_by("payload", F.struct((-F.col("v")).alias("nv"),
                                                                    F.col("payload").alias("p"))).alias("prediction"))
        k = float(self.k)
        entries = F.collect_list(F.struct(F.col("payload").cast("int"), F.col("v") / F.lit(k)))
        probs = votes.groupBy("qid").agg(F.map_from_entries(entries).alias("__m"))
        out = qs.join(best, qs["__qid"] == best["qid"], "left").drop("qid")
        out = out.join(probs, out["__qid"] == probs["qid"], "left").drop("qid", "__qid", "x")
        proba = F.array(*[F.coalesce(F.col("__m")[i], F.lit(0.0)) for i in range(self.n_classes)])
        binary = self.n_classes == 2
        return out.withColumn("proba", proba).withColumn("score", proba[1] if binary else F.lit(None).cast("double")).drop("__m")


def knn(split: SupervisedSplit, k: int = 5) -> KnnFitted:
    """Neighbours are looked up at prediction time; fitting keeps the prepared training rows."""
    return KnnFitted(split.train.select(*split.key_cols, "features", "label"), split.key_cols, k,
                     len(split.classes) if split.classes else None)


# ---------------------------------------------------------------- random Fourier features

@dataclass
class FourierMap:
    W: np.ndarray
    b: np.ndarray

    def transform(self, df: DataFrame, src: str = "features", out: str = "rff") -> DataFrame:
        W, b = self.W, self.b
        scale = math.sqrt(2.0 / len(b))

        from pyspark.sql.functions import pandas_udf

        @pandas_udf(T.ArrayType(T.DoubleType()))
        def rff(col: pd.Series) -> pd.Series:
            X = np.array(col.tolist(), dtype=float)
            Z = scale * np.cos(X @ W.T + b)
            return pd.Series(list(Z))

        return df.withColumn(out, array_to_vector(rff(vector_to_array(F.col(src)))))


def fourier_map(train: DataFrame, n_features: int, components: int = 300, seed: int = SEED) -> FourierMap:
    """RBF kernel features with gamma = 1 / (d * variance of all matrix entries)."""
    x = F.explode(vector_to_array(F.col("features")))
    r = train.select(x.alias("v")).agg(F.var_pop("v")).first()[0] or 1.0
    gamma = 1.0 / (n_features * r) if r > 0 else 1.0 / n_features
    rng = np.random.default_rng(seed)
    W = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, n_features))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return FourierMap(W, b)


@dataclass
class SvcFitted:
    fmap: FourierMap
    model: object
    binary: bool

    def predict(self, df: DataFrame) -> DataFrame:
        cols = df.columns
        z = self.fmap.transform(df)
        out = self.model.transform(z.withColumnRenamed("features", "__f").withColumnRenamed("rff", "features"))
        out = out.drop("features").withColumnRenamed("__f", "features")
        raw = vector_to_array(F.col("rawPrediction"))
        return out.select(*cols, F.col("prediction").cast("double").alias("prediction"),
                          (raw[1] if self.binary else F.lit(None).cast("double")).alias("score"),
                          F.lit(None).cast("array<double>").alias("proba"))


def kernel_svc(split: SupervisedSplit, C: float = 1.0, components: int = 200) -> SvcFitted:
    """Hinge loss with C on the summed loss: regParam = 1 / (C * total weight)."""
    fmap = fourier_map(split.train, split.n_features, components)
    train = fmap.transform(split.train).drop("features").withColumnRenamed("rff", "features")
    wsum = float(split.train.agg(F.sum("weight")).first()[0])
    est = MC.LinearSVC(featuresCol="features", labelCol="label", regParam=1.0 / (C * wsum), maxIter=100,
                       standardization=False)
    if split.class_weights:
        est = est.setWeightCol("weight")
    binary = len(split.classes) == 2
    if not binary:
        est = MC.OneVsRest(classifier=est, featuresCol="features", labelCol="label")
    return SvcFitted(fmap, est.fit(train), binary)


# ---------------------------------------------------------------- distributed gradient loop

def _whole_groups(batches, column: str):
    """Batches cut where ``column`` changes; rows of one value must follow each other."""
    kept = []
    for pdf in batches:
        for _, rows in pdf.groupby(column, sort=False):
            if kept and kept[-1][column].iloc[0] != rows[column].iloc[0]:
                yield pd.concat(kept)
                kept = []
            kept.append(rows)
    if kept:
        yield pd.concat(kept)


def _partition_sums(df: DataFrame, fn, width: int, whole: str | None = None) -> np.ndarray:
    """Sum of ``fn(pdf) -> vector`` over all Arrow batches, or over all groups of column ``whole``.

    Tasks add up their own batches and Spark adds the tasks, so the driver
    receives ``width`` numbers however long the table is.
    """
    def run(it):
        total = np.zeros(width)
        for pdf in _whole_groups(it, whole) if whole else it:
            if not pdf.empty:
                total += fn(pdf)
        yield pd.DataFrame({"at": np.arange(width), "g": total})

    out = np.zeros(width)
    for r in df.mapInPandas(run, "at int, g double").groupBy("at").agg(F.sum("g").alias("g")).collect():
        out[r["at"]] = r["g"]
    return out


@dataclass
class LinearRffRegressor:
    fmap: FourierMap
    w: np.ndarray
    y_mean: float
    y_sd: float

    def predict(self, df: DataFrame) -> DataFrame:
        W, b, w = self.fmap.W, self.fmap.b, self.w
        scale = math.sqrt(2.0 / len(b))
        ym, ys = self.y_mean, self.y_sd
        from pyspark.sql.functions import pandas_udf

        @pandas_udf(T.DoubleType())
        def pred(col: pd.Series) -> pd.Series:
            X = np.array(col.tolist(), dtype=float)
            Z = scale * np.cos(X @ W.T + b)
            return pd.Series((Z @ w[:-1] + w[-1]) * ys + ym)

        return df.withColumn("prediction", pred(vector_to_array(F.col("features"))))


def row_blocks(data: DataFrame) -> RDD:
    """Rows (x, label) held together as single-precision matrices and targets, so that no step has to take rows apart."""
    def pack(batches):
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array([v.astype(np.float32).tobytes()], pa.binary()) for v in (
                    batch.column("x").flatten().to_numpy(zero_copy_only=False), batch.column("label").to_numpy(zero_copy_only=False))], ["x", "y"])

    def unpack(row):
        y = np.frombuffer(row["y"], np.float32)
        return np.frombuffer(row["x"], np.float32).reshape(len(y), -1), y

    packed = materialize(data.select("x", F.col("label").cast("double").alias("label")).mapInArrow(pack, "x binary, y binary"))
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def kernel_svr(split: SupervisedSplit, C: float = 1.0, epsilon: float = 0.1, components: int = 300,
               iters: int = 150, lr: float = 0.05) -> LinearRffRegressor:
    """Epsilon-insensitive regression on RBF features of the standardised target.

    Minimises |w|^2 / 2 + C * sum(max(0, |y - f(x)| - eps)) by full-batch Adam;
    each step is one Spark job that sums subgradients over blocks of rows.
    """
    fmap = fourier_map(split.train, split.n_features, components)
    st = split.train.agg(F.avg("label"), F.stddev_pop("label"), F.count(F.lit(1))).first()
    ym, ys, n = float(st[0]), float(st[1] or 1.0), int(st[2])
    rows = row_blocks(split.train.select(vector_to_array(F.col("features")).alias("x"), ((F.col("label") - ym) / ys).alias("label")))
    # cosines take most of a step and are many times faster in single precision
    W, b = fmap.W.astype(np.float32), fmap.b.astype(np.float32)
    scale = math.sqrt(2.0 / len(b))
    D = len(b) + 1
    w = np.zeros(D)
    m1, m2 = np.zeros(D), np.zeros(D)
    for t in range(1, iters + 1):
        def grad(block, cur=w.astype(np.float32)):
            total = np.zeros(D)
            for lo in range(0, len(block[1]), SVR_ROWS):
                X, y = (part[lo:lo + SVR_ROWS] for part in block)
                Z = X @ W.T
                Z += b
                np.cos(Z, out=Z)
                r = y - np.float32(scale) * (Z @ cur[:-1]) - cur[-1]
                s = (r < -epsilon).astype(np.float32) - (r > epsilon)
                total[:-1] += scale * (s @ Z)
                total[-1] += s.sum()
            return total

        g = C * add_up(rows.map(grad)) / n
        g[:-1] += w[:-1] / n
        m1 = 0.9 * m1 + 0.1 * g
        m2 = 0.999 * m2 + 0.001 * g * g
        w = w - lr * (m1 / (1 - 0.9 ** t)) / (np.sqrt(m2 / (1 - 0.999 ** t)) + 1e-8)
    rows.unpersist()
    return LinearRffRegressor(fmap, w, ym, ys)


# ---------------------------------------------------------------- multilayer perceptron

def _mlp_forward(params, X, activation="relu"):
    acts = [X]
    h = X
    for i, (Wl, bl) in enumerate(params):
        z = h @ Wl + bl
        h = z if i == len(params) - 1 else np.tanh(z) if activation == "tanh" else np.maximum(z, 0.0)
        acts.append(h)
    return acts


def _softmax(z):
    z = z - z.max(1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(1, keepdims=True)


def _mlp_gradient(params, X, Y, task, activation):
    """Loss and its slope for every weight, both summed over the rows."""
    acts = _mlp_forward(params, X, activation)
    out = _softmax(acts[-1]) if task == "classification" else acts[-1]
    loss = -(Y * np.log(out + 1e-12)).sum() if task == "classification" else ((out - Y) ** 2).sum() / 2
    delta, slopes = out - Y, []
    for at in range(len(params) - 1, -1, -1):
        slopes.append((acts[at].T @ delta, delta.sum(0)))
        if at:
            delta = (delta @ params[at][0].T) * (1 - acts[at] ** 2 if activation == "tanh" else acts[at] > 0)
    return float(loss), _flat(slopes[::-1])


def _flat(params) -> np.ndarray:
    return np.concatenate([part for W, b in params for part in (W.ravel(), b)])


def _layers(flat: np.ndarray, sizes: list[int]) -> list:
    params, at = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        params.append((flat[at:at + a * b].reshape(a, b), flat[at + a * b:at + a * b + b]))
        at += a * b + b
    return params


@dataclass
class MlpFitted:
    params: list
    task: str
    y_mean: float = 0.0
    y_sd: float = 1.0
    n_classes: int = 0
    history: list = field(default_factory=list)
    activation: str = "relu"

    def predict(self, df: DataFrame) -> DataFrame:
        params, task, ym, ys, activation = self.params, self.task, self.y_mean, self.y_sd, self.activation
        from pyspark.sql.functions import pandas_udf

        if task == "regression":
            @pandas_udf(T.DoubleType())
            def pred(col: pd.Series) -> pd.Series:
                X = np.array(col.tolist(), dtype=float)
                return pd.Series(_mlp_forward(params, X, activation)[-1][:, 0] * ys + ym)
            return df.withColumn("prediction", pred(vector_to_array(F.col("features"))))

        @pandas_udf(T.ArrayType(T.DoubleType()))
        def proba(col: pd.Series) -> pd.Series:
            X = np.array(col.tolist(), dtype=float)
            return pd.Series(list(_softmax(_mlp_forward(params, X, activation)[-1])))

        return _proba_to_outputs(df, proba(vector_to_array(F.col("features"))), self.n_classes == 2)


def _mlp_local(flat, sizes, X, Y, task, alpha, lr, epochs, batch, seed, activation):
    """A few epochs of Adam on one block of rows, starting from the shared weights."""
    rng = np.random.default_rng(seed)
    decay = _flat([(np.full((a, b), alpha), np.zeros(b)) for a, b in zip(sizes[:-1], sizes[1:])])
    m, v, step = np.zeros_like(flat), np.zeros_like(flat), 0
    for _ in range(epochs):
        order = rng.permutation(len(X))
        for lo in range(0, len(X), batch):
            idx = order[lo:lo + batch]
            g = (_mlp_gradient(_layers(flat, sizes), X[idx], Y[idx], task, activation)[1] + decay * flat) / len(idx)
            step += 1
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            flat = flat - lr * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return flat


def mlp(split: SupervisedSplit, hidden: tuple[int, ...] = (64, 32), alpha: float = 1e-4, lr: float = 1e-3,
        max_epochs: int = 500, local_epochs: int = 10, patience: int = 3, batch: int = 200,
        activation: str = "relu") -> MlpFitted:
    """Relu or tanh network, softmax (classes) or linear (standardised target) output.

    A hash of the key deals the rows to blocks of about ``MLP_BLOCK``. Each round trains every block for
    ``local_epochs`` from the shared weights, and Spark averages what they learned. Blocks follow from the
    keys alone, so neither cores nor partitions change the model. A tenth of the rows is held out; training
    ends after ``patience`` rounds that do not lower its loss, and keeps the best weights.
    """
    task, k = split.task, len(split.classes) if split.task == "classification" else 1
    st = split.train.agg(F.avg("label"), F.stddev_pop("label"), F.count(F.lit(1)),
                         Summarizer.mean(F.col("features")), Summarizer.std(F.col("features"))).first()
    ym, ys = (float(st[0] or 0.0), float(st[1] or 1.0)) if task == "regression" else (0.0, 1.0)
    # encoded columns may be thousands wide, so training sees all of them at one scale
    middle, width = st[3].toArray(), np.where(st[4].toArray() > 0, st[4].toArray(), 1.0)
    order = row_hash("mlp-order", split.key_cols)
    data = split.train.select(vector_to_array(F.col("features")).alias("x"), F.col("label"),
                              (row_hash("mlp-valid", split.key_cols) % F.lit(10) == 0).alias("valid"),
                              (row_hash("mlp-block", split.key_cols) % F.lit(max(1, int(st[2]) // MLP_BLOCK))).alias("block"),
                              order.alias("order"))
    data = materialize(data.repartition("block").sortWithinPartitions("block", "order", "label", "x"))
    sizes = [split.n_features, *hidden, k]
    rng = np.random.default_rng(SEED)
    flat = _flat([(rng.uniform(-lim, lim, (a, b)), np.zeros(b))
                  for a, b in zip(sizes[:-1], sizes[1:]) for lim in (math.sqrt(6.0 / (a + b)),)])
    best, best_flat, bad, history = math.inf, flat, 0, []
    for rnd in range(max(1, max_epochs // local_epochs)):
        def learn(rows, flat=flat, rnd=rnd):
            """Held-out rows and their loss, other rows, and the weights learned from these times their number."""
            X, y = (np.stack(rows["x"].to_numpy()).astype(float) - middle) / width, rows["label"].to_numpy(dtype=float)
            out = rows["valid"].to_numpy(dtype=bool)
            Y = np.eye(k)[y.astype(int)] if task == "classification" else ((y - ym) / ys)[:, None]
            loss = _mlp_gradient(_layers(flat, sizes), X[out], Y[out], task, activation)[0]
            seed = [SEED, rnd, int(rows["block"].iloc[0])]
            new = _mlp_local(flat, sizes, X[~out], Y[~out], task, alpha, lr, local_epochs, batch, seed, activation)
            return np.concatenate([[out.sum(), loss, (~out).sum()], new * (~out).sum()])

        held, loss, n, *learned = _partition_sums(data, learn, 3 + len(flat), whole="block")
        history.append(float(loss / max(held, 1)))
        if history[-1] < best - 1e-4:
            best, best_flat, bad = history[-1], flat, 0
        else:
            bad += 1
            if bad >= patience:
                break
        if n:
            flat = np.array(learned) / n
    # without held-out rows there is nothing to choose by
    (W, b), *rest = _layers(best_flat if held else flat, sizes)
    W = W / width[:, None]  # the first layer takes over the scaling
    return MlpFitted([(W, b - middle @ W), *rest], task, ym, ys, k, history, activation)


# ---------------------------------------------------------------- extremely randomised trees

def _sums_by_node(data: DataFrame, forest: tuple, roots: range, nodes: range, measure, work, sums: int,
                  ends: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and minima over the rows in each of ``nodes``, open nodes of the trees that start at ``roots``.

    ``work(X, M, at)`` gives both sets of values per row; M holds the row's
    measures and ``at`` its node, counted from the first of ``nodes``.
    """
    first, n = nodes.start, len(nodes)

    def run(it):
        total, least, seen = np.zeros((n, sums)), np.full((n, ends), np.inf), np.zeros(n, dtype=bool)
        feat, thr, left = forest
        for pdf in it:
            if pdf.empty:
                continue
            X = np.stack(pdf["x"].to_numpy()).astype(float)
            M, rows = measure(pdf["label"].to_numpy(dtype=float), pdf["weight"].to_numpy(dtype=float)), np.arange(len(X))
            for root in roots:
                node = np.full(len(X), root)
                while (inner := feat[node] >= 0).any():
                    right = X[rows, np.where(inner, feat[node], 0)] > thr[node]
                    node = np.where(inner, left[node] + right, node)
                inside = np.flatnonzero((node >= first) & (node < first + n))
                if not len(inside):
                    continue
                inside = inside[np.argsort(node[inside], kind="stable")]
                at = node[inside] - first
                here, starts = np.unique(at, return_index=True)
                added, low = work(X[inside], M[inside], at)
                total[here] += np.add.reduceat(added, starts)
                if ends:
                    least[here] = np.minimum(least[here], np.minimum.reduceat(low, starts))
                seen[here] = True
        if len(at := np.flatnonzero(seen)):
            yield pd.DataFrame({"node": at, "total": list(total[at]), "least": list(least[at])})

    found = (data.mapInPandas(run, "node long, total array<double>, least array<double>").groupBy("node")
             .agg(F.array(*[F.sum(F.col("total")[i]) for i in range(sums)]).alias("total"),
                  F.array(*[F.min(F.col("least")[i]) for i in range(ends)]).alias("least")).collect())
    total, least = np.zeros((n, sums)), np.full((n, ends), np.inf)
    for r in found:
        total[r["node"]] = r["total"]
        if ends:
            least[r["node"]] = r["least"]
    return total, least


def _apply_tree(tree, X):
    feat, thr, left, right, value = tree
    node = np.zeros(len(X), dtype=np.int64)
    for _ in range(64):
        f = feat[node]
        active = f >= 0
        if not active.any():
            break
        go_left = X[np.arange(len(X)), np.where(active, f, 0)] <= thr[node]
        nxt = np.where(go_left, left[node], right[node])
        node = np.where(active, nxt, node)
    return value[node]


@dataclass
class ForestFitted:
    trees: list
    task: str
    n_classes: int

    def predict(self, df: DataFrame) -> DataFrame:
        trees, task, k = self.trees, self.task, self.n_classes
        from pyspark.sql.functions import pandas_udf

        @pandas_udf(T.ArrayType(T.DoubleType()))
        def avg(col: pd.Series) -> pd.Series:
            X = np.array(col.tolist(), dtype=float)
            acc = sum(_apply_tree(t, X) for t in trees) / len(trees)
            return pd.Series(list(acc))

        out = df.withColumn("__v", avg(vector_to_array(F.col("features"))))
        if task == "regression":
            return out.withColumn("prediction", F.col("__v")[0]).drop("__v")
        return _proba_to_outputs(out, F.col("__v"), k == 2).drop("__v")


def extra_trees(split: SupervisedSplit, n_estimators: int = 100, max_depth: int = 10,
                max_features: str | int = "auto") -> ForestFitted:
    """Trees without bootstrap, one uniform random cut per candidate feature, best cut kept.

    Each level takes two passes over the rows: one for the totals and feature
    ranges of the open nodes, one for the left sides of their random cuts.
    The driver holds the trees and these sums, never rows.
    """
    task, d = split.task, split.n_features
    k = len(split.classes) if task == "classification" else 1
    if max_features == "auto":
        max_features = max(1, int(math.sqrt(d))) if task == "classification" else d
    c = min(max_features, d)
    data = split.train.select(vector_to_array(F.col("features")).alias("x"), "label", "weight")
    # squares are summed about the mean, where they lose no digits
    centre = 0.0 if task == "classification" else float(data.agg(F.avg("label")).first()[0])

    def measure(y, w):
        if task == "classification":
            return np.eye(k)[y.astype(int)] * w[:, None]
        return np.stack([w, w * (y - centre), w * (y - centre) ** 2], axis=1)

    def impurity(m):
        size = m.sum(-1) if task == "classification" else m[..., 0]
        part = (m ** 2).sum(-1) if task == "classification" else m[..., 1] ** 2
        return (size if task == "classification" else m[..., 2]) - part / np.where(size > 0, size, 1.0)

    m = k if task == "classification" else 3
    step = max(1, NODE_SUMS // max(m + 2 * d, c * m))
    rng = np.random.default_rng(SEED)
    tree = np.arange(n_estimators)
    feat, thr, left = np.full(n_estimators, -1), np.zeros(n_estimators), np.full(n_estimators, -1)
    totals, first = [], 0
    for depth in range(max_depth + 1):
        last = len(feat)
        chosen, cut_at = np.full(last - first, -1), np.zeros(last - first)
        for a in range(first, last, step):
            nodes = range(a, min(a + step, last))
            # nodes of a level lie in the order of their trees
            roots, forest = range(tree[a], tree[nodes[-1]] + 1), (feat, thr, left)
            total, ends = _sums_by_node(data, forest, roots, nodes, measure,
                                        lambda X, M, at: (M, np.hstack([X, -X])), m, 2 * d)
            totals.append(total)
            if depth == max_depth:
                continue
            low, high = ends[:, :d], -ends[:, d:]
            order = np.where(high > low, rng.random(low.shape), 2.0).argsort(1)[:, :c]
            low, high = np.take_along_axis(low, order, 1), np.take_along_axis(high, order, 1)
            usable = (high > low) & (impurity(total) > 1e-12)[:, None]
            low, high = np.where(usable, low, 0.0), np.where(usable, high, 0.0)
            cuts = np.minimum(low + rng.random(low.shape) * (high - low), np.nextafter(high, low))
            if not usable.any():
                continue

            def left_sides(X, M, at, order=order, cuts=cuts):
                goes = np.take_along_axis(X, order[at], 1) <= cuts[at]
                return (goes[:, :, None] * M[:, None, :]).reshape(len(X), -1), None

            sides, _ = _sums_by_node(data, forest, roots, nodes, measure, left_sides, c * m, 0)
            sides = sides.reshape(len(nodes), c, m)
            rest = np.where(usable, impurity(sides) + impurity(total[:, None] - sides), np.inf)
            best, at = rest.argmin(1), np.arange(len(nodes))
            split_up = usable.any(1)
            chosen[a - first:nodes.stop - first] = np.where(split_up, order[at, best], -1)
            cut_at[a - first:nodes.stop - first] = np.where(split_up, cuts[at, best], 0.0)
        parents = first + np.flatnonzero(chosen >= 0)
        feat[first:], thr[first:], left[parents] = chosen, cut_at, last + 2 * np.arange(len(parents))
        new = 2 * len(parents)
        tree = np.concatenate([tree, np.repeat(tree[parents], 2)])
        feat, thr, left = (np.concatenate([v, np.full(new, e)]) for v, e in ((feat, -1), (thr, 0.0), (left, -1)))
        first = last
        if not new:
            break
    total = np.concatenate(totals)
    value = total / total.sum(1, keepdims=True) if task == "classification" else centre + total[:, 1:2] / total[:, :1]
    place, trees = np.zeros(len(feat), dtype=int), []
    for t in range(n_estimators):
        own = np.flatnonzero(tree == t)
        place[own] = np.arange(len(own))
        to_left = np.where(feat[own] >= 0, place[left[own]], -1)
        trees.append((feat[own], thr[own], to_left, np.where(to_left >= 0, to_left + 1, -1), value[own]))
    return ForestFitted(trees, task, k)
