"""Kernel regression against the same steps taken over one matrix."""

import math
from types import SimpleNamespace

import numpy as np
from pyspark.ml.functions import array_to_vector

from tabwright.models import custom as C


def test_svr_steps_take_one_job_each_and_equal_a_plain_loop(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 3))
    y = 5000 + 100 * np.sin(x[:, 0]) + 30 * x[:, 1]
    rows = spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(x, y)], "x array<double>, label double").repartition(3)
    split = SimpleNamespace(train=rows.select(array_to_vector("x").alias("features"), "label"), n_features=3)
    spark.sparkContext.setJobGroup("svr", "kernel regression")
    fitted = C.kernel_svr(split, components=40, iters=30)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("svr")) < 30 + 15  # a job per step, besides the statistics
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    Z = np.hstack([math.sqrt(2 / 40) * np.cos(x @ fitted.fmap.W.T + fitted.fmap.b), np.ones((700, 1))])
    w, m, v = np.zeros(41), np.zeros(41), np.zeros(41)
    for t in range(1, 31):
        r = (y - y.mean()) / y.std() - Z @ w
        g = Z.T @ ((r < -0.1) * 1.0 - (r > 0.1)) / 700 + np.append(w[:-1], 0) / 700
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    np.testing.assert_allclose(fitted.w, w, atol=5e-3)
