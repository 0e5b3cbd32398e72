"""Learners on small made-up tables with planted structure."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.models import custom
from tabwright.models import unsupervised as U
from tabwright.models.base import supervised_split
from tabwright.operators import metrics as M
from tabwright.operators.prep import ColumnPrep


@pytest.fixture(scope="module")
def blobs(spark):
    # three made-up, well separated groups plus 6 far-away points
    rng = np.random.default_rng(7)
    rows = []
    for g, c in enumerate([(0, 0), (6, 0), (0, 6)]):
        for _ in range(100):
            rows.append((len(rows), g, [float(c[0] + rng.normal()), float(c[1] + rng.normal())]))
    for j in range(6):
        rows.append((len(rows), -1, [40.0 + 5 * j, -40.0]))
    return spark.createDataFrame(rows, "id long, truth long, x array<double>")


def _purity(df, lab):
    pdf = df.join(lab, "id").filter("truth >= 0").toPandas()
    return pdf.groupby("cluster").truth.agg(lambda s: s.value_counts().iloc[0]).sum() / len(pdf)


def test_kmeans_family_recovers_groups(blobs):
    core = blobs.filter("truth >= 0")
    C, _ = U.kmeans(core, 3, n_init=3)
    assert _purity(core, core.select("id", U.label_by_centres(core, C).alias("cluster"))) > 0.99
    C = U.minibatch_kmeans(core, 3, n_init=2, batch=128, steps=20)
    assert _purity(core, core.select("id", U.label_by_centres(core, C).alias("cluster"))) > 0.95
    C, g = U.agglomerative(core, 3, summaries=30)
    assert _purity(core, core.select("id", U.label_by_centres(core, C, g).alias("cluster"))) > 0.99
    assert _purity(core, U.birch(core, 3, 0.5).select("id", "cluster")) > 0.95
    gm = U.gaussian_mixture(core, 3).select("id", "cluster")
    assert _purity(core, gm) > 0.95


@pytest.mark.parametrize("detector", ["iforest", "lof", "envelope", "ocsvm"])
def test_anomaly_detectors_flag_planted_points(blobs, detector):
    if detector == "iforest":
        out = U.isolation_forest(blobs, 50, 64, 0.05)
    elif detector == "lof":
        out = U.local_outlier_factor(blobs, 10, 0.05)
    elif detector == "envelope":
        out = U.elliptic_envelope(blobs, 0.05)
    else:
        out = U.one_class_svm(blobs, 0.05, landmarks=100, iters=30)
    flagged = {r["id"] for r in out.filter("is_anomaly").collect()}
    planted = {r["id"] for r in blobs.filter("truth < 0").collect()}
    assert planted <= flagged
    assert abs(len(flagged) - 0.05 * 306) <= 4


def test_ward_merge_groups_close_centres():
    C = np.array([[0.0], [0.1], [5.0], [5.2], [9.0]])
    g = U.ward_merge(C, np.ones(5), 3)
    assert g[0] == g[1] and g[2] == g[3] and len(set(g)) == 3


def test_birch_merges_many_small_summaries_like_one_pair_at_a_time(spark):
    # made-up points, nearly each in a cell of its own
    X = np.random.default_rng(5).uniform(0, 100, (1300, 2))
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(X)], "id long, x array<double>")
    cells = [(r["n"], np.array(r["s"]) / r["n"], r["ss"]) for r in U.cell_summaries(df, 0.5)[0].collect()]
    assert len(cells) > U.MAX_SUMMARIES and all(ss / n - (c ** 2).sum() <= 0.5 ** 2 for n, c, ss in cells)
    n, C = np.array([c[0] for c in cells]), np.array([c[1] for c in cells])
    want = U.ward_merge(C, n, 3)[((X[:, None] - C[None]) ** 2).sum(2).argmin(1)]
    got = {r["id"]: r["cluster"] for r in U.birch(df, 3, 0.5).collect()}
    same = np.mean([got[i] == got[j] and want[i] == want[j] or got[i] != got[j] and want[i] != want[j]
                    for i in range(0, 1300, 7) for j in range(1300)])
    assert len(got) == 1300 and same > 0.99  # a point near a cell's edge may be nearest to the mean of the next cell


@pytest.fixture(scope="module")
def learnable(spark):
    # made-up rows: class and amount both follow x1 and x2, with a little noise
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        x1, x2 = rng.normal(), rng.normal()
        rows.append((i, float(x1), float(x2), "yes" if x1 + 0.5 * x2 + 0.3 * rng.normal() > 1.0 else "no",
                     float(3 * x1 - 2 * x2 + 0.1 * rng.normal())))
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, y string, amount double")


def test_network_depends_on_rows_but_not_on_their_partitions(spark, learnable, monkeypatch):
    monkeypatch.setattr(custom, "MLP_BLOCK", 100)
    wide = learnable.withColumn("x2", F.col("x2") * 50_000)
    split = supervised_split(wide, "amount", ["x1", "x2"], "regression", ["id"],
                             config=[ColumnPrep(c, "numeric", "median", "None", None, False) for c in ("x1", "x2")])
    found = []
    for parts in (1, 7):
        found.append(custom.mlp(replace(split, train=split.train.repartition(parts)), max_epochs=200))
    for (W, b), (V, c) in zip(found[0].params, found[1].params):
        assert np.allclose(W, V, rtol=1e-6, atol=1e-12) and np.allclose(b, c, rtol=1e-6, atol=1e-9)
    p = found[0].predict(split.test).select(F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    assert M.regression_scores(p)["r2"] > 0.9


@pytest.mark.parametrize("task", ["classification", "regression"])
def test_extra_trees_grow_without_rows_on_the_driver(learnable, monkeypatch, task):
    s = supervised_split(learnable, "y" if task == "classification" else "amount", ["x1", "x2"], task, ["id"])
    rows = s.train.select("features", "label", "weight").collect()
    collect, fetched = type(s.train).collect, []
    monkeypatch.setattr(type(s.train), "collect", lambda df: fetched.append(collect(df)) or fetched[-1])
    trees = custom.extra_trees(s, 3, 4).trees
    assert max(map(len, fetched)) <= 3 * 2 ** 4
    X, y, w = np.array([r[0].toArray() for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    for tree in trees:
        got = custom._apply_tree(tree, X)
        assert len(np.unique(got, axis=0)) > 4
        for leaf in np.unique(got, axis=0):  # a leaf's value is the mean of the rows that reach it
            here = (got == leaf).all(1)
            assert np.average(y[here], weights=w[here]) == pytest.approx(leaf[-1])
