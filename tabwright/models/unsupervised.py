"""Clustering, anomaly detection and projection as Spark jobs.

Moments (sums of x and x x^T) are gathered per Arrow batch and summed on
the driver, which only ever holds d x d matrices; everything row-sized stays
in Spark. Iterative methods (mini-batch k-means, MCD steps, DBSCAN label
propagation, the one-class boundary) run one job per round.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.columns import row_hash
from tabwright.models import neighbors as NB
from tabwright.models.custom import _partition_sums
from tabwright.operators.quantiles import quantile
from tabwright.session import materialize, ship_package

SEED = 42
MAX_SUMMARIES = 1000


def dot(x: Column, v: np.ndarray) -> Column:
    """x . v for an array column and a fixed vector, as a JVM expression."""
    return F.aggregate(F.zip_with(x, F.array(*[F.lit(float(a)) for a in v]), lambda a, b: a * b),
                       F.lit(0.0), lambda acc, y: acc + y)


def moments(df: DataFrame, col: str, d: int, centre: np.ndarray | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sum x, sum x x^T) of an array column, optionally after subtracting ``centre``."""
    c = np.zeros(d) if centre is None else centre

    def fn(pdf):
        X = np.array(pdf[col].tolist(), dtype=float) - c
        return np.concatenate([[len(X)], X.sum(0), (X.T @ X).ravel()])

    v = _partition_sums(df.select(col), fn, 1 + d + d * d)
    return int(v[0]), v[1:1 + d], v[1 + d:].reshape(d, d)


def nearest_centre(x: Column, centres: np.ndarray) -> Column:
    """Index of the closest centre (squared Euclidean), as a JVM expression."""
    d2 = [F.aggregate(F.zip_with(x, F.array(*[F.lit(float(a)) for a in c]), lambda a, b: (a - b) * (a - b)),
                      F.lit(0.0), lambda acc, y: acc + y) for c in centres]
    arr = F.array(*d2)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def min_sq_dist(x: Column, centres: np.ndarray) -> Column:
    d2 = [F.aggregate(F.zip_with(x, F.array(*[F.lit(float(a)) for a in c]), lambda a, b: (a - b) * (a - b)),
                      F.lit(0.0), lambda acc, y: acc + y) for c in centres]
    return F.array_min(F.array(*d2))


# ---------------------------------------------------------------- k-means family

def kmeans(df: DataFrame, k: int = 3, n_init: int = 10, max_iter: int = 300) -> tuple[np.ndarray, float]:
    """MLlib k-means from ``n_init`` seeds; the run with the lowest inertia wins."""
    data = df.select(array_to_vector("x").alias("features"))
    best = None
    for s in range(n_init):
        m = KMeans(k=k, seed=SEED + s, maxIter=max_iter, tol=1e-6, featuresCol="features").fit(data)
        cost = m.summary.trainingCost
        if best is None or cost < best[1]:
            best = (np.array(m.clusterCenters()), cost)
    return best


def minibatch_kmeans(df: DataFrame, k: int = 3, n_init: int = 3, batch: int = 1024, steps: int = 30) -> np.ndarray:
    """Mini-batch k-means (per-centre learning rate 1 / count); best start by full inertia."""
    n = df.count()
    frac = min(1.0, batch / max(n, 1))
    best = None
    for s in range(n_init):
        init = df.select("x").orderBy(row_hash(f"mbk-init-{s}", ["id"])).limit(k).collect()
        C = np.array([r["x"] for r in init], dtype=float)
        counts = np.zeros(k)
        for t in range(steps):
            b = df.sample(False, frac, SEED + 1000 * s + t).select(nearest_centre(F.col("x"), C).alias("c"), "x")
            st = b.groupBy("c").agg(F.count(F.lit(1)).alias("n"),
                                    F.array(*[F.sum(F.col("x")[j]) for j in range(C.shape[1])]).alias("s")).collect()
            moved = 0.0
            for r in st:
                j = r["c"]
                counts[j] += r["n"]
                eta = r["n"] / counts[j]
                new = (1 - eta) * C[j] + eta * (np.array(r["s"]) / r["n"])
                moved = max(moved, float(np.abs(new - C[j]).max()))
                C[j] = new
            if moved < 1e-4:
                break
        inertia = df.agg(F.sum(min_sq_dist(F.col("x"), C))).first()[0]
        if best is None or inertia < best[1]:
            best = (C.copy(), inertia)
    return best[0]


def ward_merge(centres: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Ward merging of weighted centroids down to ``k`` groups; returns a group per centroid.

    Keeps the merge-cost matrix and updates one row and column per merge,
    so m summaries cost O(m^2) per step.
    """
    m = len(centres)
    C = centres.astype(float).copy()
    W = weights.astype(float).copy()
    alive = np.ones(m, dtype=bool)
    owner = np.arange(m)

    def cost_row(i):
        d2 = ((C - C[i]) ** 2).sum(1)
        c = W * W[i] / (W + W[i]) * d2
        c[~alive] = np.inf
        c[i] = np.inf
        return c

    cost = np.full((m, m), np.inf)
    for i in range(m):
        cost[i] = cost_row(i)
    n_alive = m
    while n_alive > k:
        a, b = np.unravel_index(np.argmin(cost), cost.shape)
        i, j = (a, b) if a < b else (b, a)
        tot = W[i] + W[j]
        C[i] = (C[i] * W[i] + C[j] * W[j]) / tot
        W[i] = tot
        alive[j] = False
        owner[owner == j] = i
        cost[j, :] = np.inf
        cost[:, j] = np.inf
        row = cost_row(i)
        cost[i, :] = row
        cost[:, i] = row
        n_alive -= 1
    roots = sorted(set(owner.tolist()), key=lambda r: int(np.min(np.nonzero(owner == r)[0])))
    rank = {r: g for g, r in enumerate(roots)}
    return np.array([rank[o] for o in owner])


def agglomerative(df: DataFrame, k: int = 3, summaries: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Ward clustering started from a bounded set of k-means summaries.

    Returns (summary centres, cluster of each summary); rows take the cluster
    of their nearest summary.
    """
    n = df.count()
    m = min(summaries, n)
    C, _ = kmeans(df, m, n_init=1, max_iter=50)
    lab = df.select(nearest_centre(F.col("x"), C).alias("c")).groupBy("c").count().collect()
    w = np.zeros(len(C))
    for r in lab:
        w[r["c"]] = r["count"]
    keep = w > 0
    C, w = C[keep], w[keep]
    return C, ward_merge(C, w, k)


def cell_summaries(df: DataFrame, threshold: float) -> tuple[DataFrame, Column]:
    """(cell, gid, n, s, ss): count, sum and sum of squares of each occupied cell; and the cell of a row.

    Cells have side threshold * 2 / sqrt(d), so every point of a cell lies
    within ``threshold`` of the cell centre.
    """
    d = len(df.select("x").first()["x"])
    side = 2.0 * threshold / math.sqrt(d)
    cell = F.transform(F.col("x"), lambda v: F.floor(v / F.lit(side)))
    square = F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v * v)
    g = df.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"), F.sum(square).alias("ss"),
                                           F.array(*[F.sum(F.col("x")[j]) for j in range(d)]).alias("s"))
    return materialize(g.withColumn("gid", F.monotonically_increasing_id())), cell


def ward_level(groups: DataFrame, k: int) -> DataFrame:
    """(gone, into): pairs of ``groups`` (gid, n, s, ss) that are each other's cheapest partner.

    Ward's dendrogram holds all such pairs, in whatever order they merge. The
    k - 1 dearest wait, so no merge is made that a cut into k clusters undoes.
    """
    near = NB.ward_partners(groups.select("gid", "n", F.transform("s", lambda v: v / F.col("n")).alias("x")))
    pairs = materialize(near.groupBy(F.greatest("qid", "rid").alias("gone"), F.least("qid", "rid").alias("into"))
                        .agg(F.count(F.lit(1)).alias("sides"), F.min("cost").alias("cost")).filter("sides = 2"))
    last = pairs.orderBy(F.desc("cost"), F.desc("gone")).limit(k).collect()[-1]
    cost = F.col("cost")
    return pairs.filter((cost < last["cost"]) | ((cost == last["cost"]) & (F.col("gone") <= last["gone"]))).select("gone", "into")


def birch(df: DataFrame, k: int = 3, threshold: float = 0.5) -> DataFrame:
    """``df`` with ``cluster``: radius-bounded summaries from a grid of cells, merged by Ward into ``k``.

    Spark merges the summaries level by level; the driver finishes the
    last ``MAX_SUMMARIES`` groups, with the same result as merging one pair at a time.
    """
    groups, cell = cell_summaries(df, threshold)
    d = len(groups.first()["s"])
    owner = groups.select("cell", F.col("gid").alias("group"))
    while groups.count() > max(MAX_SUMMARIES, k):
        merges = materialize(ward_level(groups, k))
        groups = materialize(groups.join(merges, F.col("gid") == F.col("gone"), "left")
                             .groupBy(F.coalesce("into", "gid").alias("gid"))
                             .agg(F.sum("n").alias("n"), F.sum("ss").alias("ss"),
                                  F.array(*[F.sum(F.col("s")[j]) for j in range(d)]).alias("s")))
        owner = materialize(owner.join(merges, F.col("group") == F.col("gone"), "left")
                            .select("cell", F.coalesce("into", "group").alias("group")))
    rows = groups.orderBy("gid").collect()
    w = np.array([r["n"] for r in rows], dtype=float)
    merged = ward_merge(np.array([r["s"] for r in rows], dtype=float) / w[:, None], w, min(k, len(rows)))
    final = df.sparkSession.createDataFrame([(r["gid"], int(g)) for r, g in zip(rows, merged)], "group long, cluster int")
    owner = owner.join(F.broadcast(final), "group").select("cell", "cluster")
    return df.withColumn("cell", cell).join(owner, "cell").drop("cell")


def label_by_centres(df: DataFrame, centres: np.ndarray, groups: np.ndarray | None = None) -> Column:
    near = nearest_centre(F.col("x"), centres)
    if groups is None:
        return near
    return F.element_at(F.array(*[F.lit(int(g)) for g in groups]), near + 1)


def gaussian_mixture(df: DataFrame, k: int = 3, max_iter: int = 100, tol: float = 1e-3,
                     reg_covar: float = 1e-6) -> DataFrame:
    """Full-covariance EM started from k-means; each iteration is one pass.

    Every Arrow batch computes responsibilities under the current
    parameters and returns its weighted sums (counts, sum x, sum x x^T per
    component, log-likelihood); the driver sums them and updates the k
    means and covariances.
    """
    ship_package(df.sparkSession)
    d = len(df.select("x").first()["x"])
    C, _ = kmeans(df, k, n_init=1)
    lab = df.select(nearest_centre(F.col("x"), C).alias("c"), "x")
    weights, means, covs = [], [], []
    n = 0
    for j in range(k):
        nj, sj, ssj = moments(lab.filter(F.col("c") == j), "x", d)
        n += nj
        mu = sj / max(nj, 1)
        weights.append(nj)
        means.append(mu)
        covs.append(ssj / max(nj, 1) - np.outer(mu, mu) + reg_covar * np.eye(d))
    weights = np.array(weights, dtype=float) / n
    data = materialize(df.select("x"))
    prev = -np.inf

    def log_resp(X, weights, means, covs):
        out = np.empty((len(X), k))
        for j in range(k):
            L = np.linalg.cholesky(covs[j])
            z = np.linalg.solve(L, (X - means[j]).T)
            out[:, j] = (np.log(weights[j]) - 0.5 * (z * z).sum(0) - np.log(np.diag(L)).sum()
                         - 0.5 * d * np.log(2 * np.pi))
        mx = out.max(1, keepdims=True)
        lse = mx[:, 0] + np.log(np.exp(out - mx).sum(1))
        return out - lse[:, None], lse

    for _ in range(max_iter):
        cw, cm, cc = weights.copy(), [m.copy() for m in means], [c.copy() for c in covs]

        def step(pdf, cw=cw, cm=cm, cc=cc):
            X = np.array(pdf["x"].tolist(), dtype=float)
            lr, lse = log_resp(X, cw, cm, cc)
            R = np.exp(lr)
            parts = [[lse.sum()]]
            for j in range(k):
                r = R[:, j]
                parts += [[r.sum()], r @ X, ((X * r[:, None]).T @ X).ravel()]
            return np.concatenate([np.asarray(p, dtype=float).ravel() for p in parts])

        v = _partition_sums(data, step, 1 + k * (1 + d + d * d))
        ll = v[0] / n
        off = 1
        for j in range(k):
            nj = v[off]
            sj = v[off + 1:off + 1 + d]
            ssj = v[off + 1 + d:off + 1 + d + d * d].reshape(d, d)
            off += 1 + d + d * d
            mu = sj / max(nj, 1e-12)
            weights[j] = nj / n
            means[j] = mu
            covs[j] = ssj / max(nj, 1e-12) - np.outer(mu, mu) + reg_covar * np.eye(d)
        if abs(ll - prev) < tol:
            break
        prev = ll
    from pyspark.sql.functions import pandas_udf
    fw, fm, fc = weights, means, covs

    @pandas_udf(T.IntegerType())
    def assign(col: pd.Series) -> pd.Series:
        X = np.array(col.tolist(), dtype=float)
        lr, _ = log_resp(X, fw, fm, fc)
        return pd.Series(lr.argmax(1).astype("int32"))

    return df.withColumn("cluster", assign(F.col("x")))


# ---------------------------------------------------------------- DBSCAN

def dbscan(df: DataFrame, eps: float = 2.0, min_samples: int = 5) -> DataFrame:
    """(id, cluster, is_core): cores within eps share a cluster; borders join their nearest core; noise is -1.

    Core points are found with exact radius counts; clusters are the chains
    of cores, merged until nothing changes, without listing pairs.
    """
    pts = df.select(F.col("id").cast("long").alias("pid"), "x")
    counts = NB.radius_counts(pts, "pid", "x", eps, enough=min_samples)
    pts = materialize(pts.join(counts, "pid").withColumn("is_core", F.col("n") >= min_samples).drop("n"))
    cores = pts.filter("is_core").select("pid", "x")
    labels = materialize(NB.chained(cores, eps))
    border = NB.nearest_within(pts.filter(~F.col("is_core")), cores, eps)
    border = border.join(labels.withColumnRenamed("pid", "rid"), "rid").select("pid", "label")
    lab = labels.unionByName(border)
    # number the clusters 0.. by bucketed hash ranks, so no single task sees every cluster id
    from tabwright.operators.sampling import rank_within
    ranked, _ = rank_within(labels.select("label").distinct(), None, ["label"], "dbscan-ids")
    ids = ranked.select("label", F.col("__rank").cast("int").alias("cluster"))
    out = pts.select("pid", "is_core").join(lab, "pid", "left").join(ids, "label", "left")
    return out.select(F.col("pid").alias("id"), F.coalesce("cluster", F.lit(-1)).alias("cluster"), "is_core")


# ---------------------------------------------------------------- isolation forest

def _c(n):
    n = np.asarray(n, dtype=float)
    return np.where(n > 2, 2.0 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2.0 * (n - 1) / np.maximum(n, 1),
                    np.where(n == 2, 1.0, 0.0))


def _grow_isolation_tree(X, rng, max_depth):
    feat, thr, left, right, size = [], [], [], [], []
    stack = [(np.arange(len(X)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        if parent >= 0:
            (right if is_right else left)[parent] = node
        if depth >= max_depth or len(idx) <= 1:
            continue
        Xi = X[idx]
        lo, hi = Xi.min(0), Xi.max(0)
        cand = np.nonzero(hi > lo)[0]
        if len(cand) == 0:
            continue
        f = rng.choice(cand)
        cut = rng.uniform(lo[f], hi[f])
        m = Xi[:, f] < cut
        feat[node], thr[node] = int(f), float(cut)
        stack.append((idx[~m], depth + 1, node, True))
        stack.append((idx[m], depth + 1, node, False))
    return np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(size)


def _path_lengths(tree, X):
    feat, thr, left, right, size = tree
    node = np.zeros(len(X), dtype=np.int64)
    depth = np.zeros(len(X))
    for _ in range(64):
        f = feat[node]
        active = f >= 0
        if not active.any():
            break
        go_left = X[np.arange(len(X)), np.where(active, f, 0)] < thr[node]
        nxt = np.where(go_left, left[node], right[node])
        depth = depth + active
        node = np.where(active, nxt, node)
    return depth + _c(size[node])


def isolation_forest(df: DataFrame, n_estimators: int = 100, max_samples: int = 256,
                     contamination: float = 0.05) -> DataFrame:
    """(id, score, is_anomaly); score is the mean path length (short = anomalous).

    Each tree draws its own ``max_samples`` rows by hash (a bounded group per
    tree), trees grow in grouped Arrow tasks, and all rows are scored with the
    collected trees. The cut is the ``contamination`` quantile of the scores.
    """
    ship_package(df.sparkSession)
    n = df.count()
    m = min(max_samples, n)
    keep = min(1.0, 2.0 * m / max(n, 1) + 64.0 / max(n, 1))
    trees_idx = F.explode(F.sequence(F.lit(0), F.lit(n_estimators - 1))).alias("tree")
    cand = df.select("id", "x", trees_idx)
    h = F.xxhash64(F.lit("iforest"), F.col("tree"), F.col("id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    cand = cand.withColumn("__h", h).filter(F.col("__h") <= F.lit(min(int(keep * (1 << 63)), (1 << 63) - 1)))
    w = Window.partitionBy("tree").orderBy("__h", "id")
    sample = cand.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= m).select("tree", "x")
    max_depth = int(math.ceil(math.log2(max(m, 2))))

    def grow(pdf):
        t = int(pdf["tree"].iloc[0])
        X = np.array(pdf["x"].tolist(), dtype=float)
        tree = _grow_isolation_tree(X, np.random.default_rng(SEED + t), max_depth)
        return pd.DataFrame({"tree": [t], "feat": [tree[0].tolist()], "thr": [tree[1].tolist()],
                             "left": [tree[2].tolist()], "right": [tree[3].tolist()], "size": [tree[4].tolist()]})

    rows = sample.groupBy("tree").applyInPandas(
        grow, "tree long, feat array<long>, thr array<double>, left array<long>, right array<long>, size array<long>"
    ).collect()
    trees = [(np.array(r["feat"]), np.array(r["thr"]), np.array(r["left"]), np.array(r["right"]), np.array(r["size"]))
             for r in sorted(rows, key=lambda r: r["tree"])]
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.DoubleType())
    def path(col: pd.Series) -> pd.Series:
        X = np.array(col.tolist(), dtype=float)
        return pd.Series(sum(_path_lengths(t, X) for t in trees) / len(trees))

    scored = materialize(df.select("id", path(F.col("x")).alias("score")))
    cut = quantile(scored, "score", contamination)
    return scored.withColumn("is_anomaly", F.col("score") < F.lit(cut))


# ---------------------------------------------------------------- local outlier factor

def local_outlier_factor(df: DataFrame, k: int = 20, contamination: float = 0.05) -> DataFrame:
    """(id, score, is_anomaly) with score = LOF over the k nearest other rows (ties kept)."""
    nb = materialize(NB.knn(df, "id", "x", df, "id", "x", k, exclude_self=True, with_ties=True)
                     .select("qid", "rid", "dist"))
    kd = nb.groupBy("qid").agg(F.max("dist").alias("kdist"))
    reach = nb.join(kd.withColumnRenamed("qid", "rid").withColumnRenamed("kdist", "rk"), "rid").withColumn(
        "reach", F.greatest("rk", "dist"))
    lrd = reach.groupBy("qid").agg((F.lit(1.0) / F.greatest(F.avg("reach"), F.lit(1e-300))).alias("lrd"))
    lrd = materialize(lrd)
    sc = nb.join(lrd.withColumnRenamed("qid", "rid").withColumnRenamed("lrd", "lrd_o"), "rid").groupBy("qid").agg(
        F.avg("lrd_o").alias("m"))
    sc = sc.join(lrd, "qid").select(F.col("qid").alias("id"), (F.col("m") / F.col("lrd")).alias("score"))
    sc = materialize(sc)
    cut = quantile(sc, "score", 1 - contamination)
    return sc.withColumn("is_anomaly", F.col("score") > F.lit(cut))


# ---------------------------------------------------------------- one-class boundary

def nystroem(df: DataFrame, gamma: float, landmarks: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """RBF kernel features from hash-chosen landmark rows: phi(x) = k(x, L) P.

    Far from every landmark the features vanish, as the kernel does; the
    landmark set is bounded, collected and used as a literal.
    """
    rows = df.select("x").orderBy(row_hash("nystroem", ["id"])).limit(landmarks).collect()
    L = np.array([r["x"] for r in rows], dtype=float)
    d2 = ((L[:, None, :] - L[None, :, :]) ** 2).sum(-1)
    K = np.exp(-gamma * d2)
    vals, vecs = np.linalg.eigh(K)
    keep = vals > 1e-10 * vals.max()
    P = vecs[:, keep] / np.sqrt(vals[keep])
    return L, P


def _kernel(x: pd.Series, L: np.ndarray, gamma: float) -> np.ndarray:
    """Kernel values k(x, L); times P they are the features."""
    X = np.stack(x.to_numpy()).astype(float) if len(x) else np.zeros((0, L.shape[1]))
    d2 = (X * X).sum(1)[:, None] + (L * L).sum(1)[None, :] - 2.0 * X @ L.T
    return np.exp(-gamma * np.maximum(d2, 0.0))


def one_class_svm(df: DataFrame, nu: float = 0.05, landmarks: int = 300, iters: int = 100,
                  lr: float = 0.05) -> DataFrame:
    """(id, score, is_anomaly): RBF one-class boundary on Nystroem kernel features.

    Minimises |w|^2 / 2 + 1 / (nu n) * sum(max(0, rho - w.z)) - rho by
    full-batch Adam from the kernel mean, one Spark job per step; the
    offset is then set at the ``nu`` quantile of w.z, so about ``nu`` of
    the rows fall outside. As z = k(x, L) P, tasks multiply kernel values by P w
    and sum them before P is applied, which spares a matrix product per row.
    """
    ship_package(df.sparkSession)
    d = len(df.select("x").first()["x"])
    n, s, ss = moments(df, "x", d)
    var = float((np.trace(ss) / n - (s / n) @ (s / n)) / d) or 1.0
    gamma = 1.0 / (d * var)
    L, P = nystroem(df, gamma, landmarks)
    D = P.shape[1]
    data = materialize(df.select("x"))

    def mean_z(pdf):
        return _kernel(pdf["x"], L, gamma).sum(0)

    w = _partition_sums(data, mean_z, len(L)) @ P / n
    rho = 0.0
    m1, m2 = np.zeros(D + 1), np.zeros(D + 1)
    for t in range(1, iters + 1):
        def grad(pdf, cw=P @ w, cr=rho):
            K = _kernel(pdf["x"], L, gamma)
            out = (K @ cw) < cr
            return np.concatenate([out @ K, [out.sum()]])

        g = _partition_sums(data, grad, len(L) + 1)
        gv = np.concatenate([w - g[:-1] @ P / (nu * n), [-1.0 + g[-1] / (nu * n)]])
        m1 = 0.9 * m1 + 0.1 * gv
        m2 = 0.999 * m2 + 0.001 * gv * gv
        step = lr * (m1 / (1 - 0.9 ** t)) / (np.sqrt(m2 / (1 - 0.999 ** t)) + 1e-8)
        w, rho = w - step[:-1], rho - step[-1]
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.DoubleType())
    def dec(col: pd.Series) -> pd.Series:
        return pd.Series(_kernel(col, L, gamma) @ (P @ w))

    scored = materialize(df.select("id", dec(F.col("x")).alias("f")))
    off = quantile(scored, "f", nu)
    return scored.select("id", (F.col("f") - F.lit(off)).alias("score")).withColumn("is_anomaly", F.col("score") < 0)


# ---------------------------------------------------------------- robust covariance

def elliptic_envelope(df: DataFrame, contamination: float = 0.05, steps: int = 10) -> DataFrame:
    """(id, score, is_anomaly): Mahalanobis distance under a minimum-covariance-determinant fit.

    Concentration steps: start from all rows, keep the h = (n + d + 1) / 2
    closest rows, refit mean and covariance, repeat until the subset is stable.
    """
    ship_package(df.sparkSession)
    d = len(df.select("x").first()["x"])
    n, s, ss = moments(df, "x", d)
    mu = s / n
    cov = ss / n - np.outer(mu, mu)
    h_frac = (n + d + 1) / 2 / n
    from pyspark.sql.functions import pandas_udf

    def dist_udf(mu, prec):
        @pandas_udf(T.DoubleType())
        def md(col: pd.Series) -> pd.Series:
            X = np.array(col.tolist(), dtype=float) - mu
            return pd.Series(np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", X, prec, X), 0.0)))
        return md

    data = materialize(df.select("id", "x"))
    prev = None
    for _ in range(steps):
        prec = np.linalg.pinv(cov)
        scored = data.withColumn("md", dist_udf(mu, prec)(F.col("x")))
        cut = quantile(scored, "md", h_frac)
        sub = scored.filter(F.col("md") <= F.lit(cut))
        n2, s2, ss2 = moments(sub, "x", d)
        mu_new = s2 / n2
        cov = ss2 / n2 - np.outer(mu_new, mu_new)
        if prev is not None and np.allclose(mu_new, prev, atol=1e-9):
            mu = mu_new
            break
        prev, mu = mu_new, mu_new
    prec = np.linalg.pinv(cov)
    scored = materialize(data.select("id", dist_udf(mu, prec)(F.col("x")).alias("score")))
    cut = quantile(scored, "score", 1 - contamination)
    return scored.withColumn("is_anomaly", F.col("score") > F.lit(cut))


# ---------------------------------------------------------------- projections

@dataclass
class Projection:
    components: np.ndarray
    centre: np.ndarray
    explained: float

    def project(self, df: DataFrame, keep: list[str]) -> DataFrame:
        xc = F.transform(F.col("x"), lambda v, i: v - F.element_at(F.array(*[F.lit(float(a)) for a in self.centre]), i + 1))
        cols = [dot(xc, v).alias(f"comp_{j + 1}") for j, v in enumerate(self.components)]
        return df.select(*keep, *cols, F.lit(self.explained).alias("explained"))


def _sign_fix(V: np.ndarray) -> np.ndarray:
    out = []
    for v in V:
        i = int(np.argmax(np.abs(v)))
        out.append(v if v[i] >= 0 else -v)
    return np.array(out)


def pca(df: DataFrame, n_components: int = 2) -> Projection:
    """Top eigenvectors of the population covariance of the centred rows."""
    d = len(df.select("x").first()["x"])
    n, s, ss = moments(df, "x", d)
    mu = s / n
    cov = ss / n - np.outer(mu, mu)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:n_components]
    V = _sign_fix(vecs[:, order].T)
    return Projection(V, mu, float(vals[order].sum() / vals.sum()))


def truncated_svd(df: DataFrame, n_components: int = 2) -> Projection:
    """Top right singular vectors of the uncentred matrix; explained = variance share of projections."""
    d = len(df.select("x").first()["x"])
    n, s, ss = moments(df, "x", d)
    vals, vecs = np.linalg.eigh(ss)
    order = np.argsort(vals)[::-1][:n_components]
    V = _sign_fix(vecs[:, order].T)
    mu = s / n
    cov = ss / n - np.outer(mu, mu)
    proj_var = sum(float(v @ cov @ v) for v in V)
    return Projection(V, np.zeros(d), proj_var / float(np.trace(cov)))
