"""Boosted trees against cuts found by trying them all, and on rows they never saw."""

import time
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from tabwright.models import adaboost as A


def made_split(spark, x, y, classes=None, parts=3):
    """Made-up training rows as a split that learners take."""
    rows = spark.createDataFrame([(v.tolist(), float(t), 1.0 + i % 2) for i, (v, t) in enumerate(zip(x, y))],
                                 "x array<double>, label double, weight double")
    return SimpleNamespace(train=rows.repartition(parts).select(array_to_vector("x").alias("features"), "label", "weight"),
                           task="classification" if classes else "regression", classes=classes, n_features=x.shape[1])


def best_first(x, y, leaves, min_rows):
    """Squared-error tree, always cutting the leaf that gains most; returns each row's leaf mean."""
    groups = [np.arange(len(y))]
    gain = lambda a, b: y[a].sum() ** 2 / len(a) + y[b].sum() ** 2 / len(b) - y[np.append(a, b)].sum() ** 2 / (len(a) + len(b))
    while len(groups) < leaves:
        found = [(gain(g[x[g, f] <= c], g[x[g, f] > c]), i, f, c) for i, g in enumerate(groups) for f in range(x.shape[1])
                 for c in np.unique(x[g, f])[:-1] if min_rows <= (x[g, f] <= c).sum() <= len(g) - min_rows]
        if not found:
            break
        _, i, f, c = max(found)
        g = groups.pop(i)
        groups += [g[x[g, f] <= c], g[x[g, f] > c]]
    out = np.empty(len(y))
    for g in groups:
        out[g] = y[g].mean()
    return out


def test_adaboost_takes_one_pass_per_stump_and_equals_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 20, (400, 2)).astype(float)
    y = ((x[:, 0] > 8) ^ (x[:, 1] > 14)).astype(int)
    split, w, votes = made_split(spark, x, y, ["no", "yes"]), np.ones(400), np.zeros(400)
    for _ in range(12):
        def impurity(f, c):
            sides = [w[m] @ np.eye(2)[y[m]] for m in (x[:, f] <= c, x[:, f] > c)]
            return -sum((s ** 2).sum() / s.sum() for s in sides)
        _, f, c = min((impurity(f, c), f, c) for f in (0, 1) for c in np.unique(x[:, f])[:-1])
        left = x[:, f] <= c
        guess = np.where(left, (w[left] @ np.eye(2)[y[left]]).argmax(), (w[~left] @ np.eye(2)[y[~left]]).argmax())
        err = w[guess != y].sum() / w.sum()
        alpha = np.log((1 - err) / err)
        votes += alpha * np.where(guess == 1, 1, -1)
        w = w * np.exp(alpha * (guess != y))
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("stumps", "AdaBoost")
    fitted = A.adaboost_classifier(split, 12)
    assert len(jobs.getJobIdsForGroup("stumps")) < 12 + 12  # a pass per round, besides bins and storing
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    out = fitted.outputs(x)
    np.testing.assert_allclose(out[:, 1] - out[:, 0], votes, atol=1e-8)


def test_adaboost_regression_weighs_rows_by_their_errors(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 30, (500, 2)).astype(float)
    y = 1e6 + 100 * np.sin(x[:, 0] / 4) + 40 * (x[:, 1] > 12)
    fitted = A.adaboost_regressor(made_split(spark, x, y), 25)
    assert len(fitted.models) > 11 and max(len(t.left) for t in fitted.models) <= 15
    w = np.ones(500)
    for tree, alpha in zip(fitted.models, fitted.alphas):
        error = np.abs(tree.value[tree.node_of(x)] - y)
        loss = w @ error / w.sum() / error.max()
        assert alpha == pytest.approx(np.log((1 - loss) / loss))
        w = w * np.exp(-alpha * (1 - error / error.max()))
    assert 1 - ((fitted.outputs(x)[:, 0] - y) ** 2).mean() / y.var() > 0.9


def jobs_of(spark, work) -> int:
    """Spark jobs that ``work`` runs."""
    spark.sparkContext.setJobGroup(name := f"counted-{time.time()}", "counted")
    work()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_adaboost_sums_of_few_tasks_need_no_shuffle(spark):
    rng = np.random.default_rng(14)
    x = rng.normal(size=(400, 2))
    tracker, name = spark.sparkContext.statusTracker(), "stages of AdaBoost"
    rows, _ = A._start(made_split(spark, x, x[:, 0], parts=8))
    assert rows.getNumPartitions() == 8
    spark.sparkContext.setJobGroup(name, name)
    total = A._add(rows, lambda x, y, logs: np.array([len(y), y.sum()]))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert total.tolist() == pytest.approx([400, x[:, 0].sum()])
    assert [len(tracker.getJobInfo(j).stageIds) for j in tracker.getJobIdsForGroup(name)] == [1]
