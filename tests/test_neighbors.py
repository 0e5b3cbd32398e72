import numpy as np
import pandas as pd
import pytest

from tabwright.models import neighbors as NB
from tabwright.models import unsupervised as U


def _points(spark, n=120, seed=1):
    rng = np.random.default_rng(seed)
    X = np.round(rng.normal(0, 1, (n, 3)), 1)  # rounding makes distance ties
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)], "id long, x array<double>")
    return X, df


@pytest.mark.parametrize("rows", [1000, 37, 5])
def test_knn_equals_brute_force(spark, rows):
    X, df = _points(spark)
    got = NB.knn(df, "id", "x", df, "id", "x", 4, exclude_self=True, with_ties=True, cell_rows=rows).collect()
    d = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    for i in range(len(X)):
        kth = np.sort(d[i])[3]
        want = set(np.nonzero(d[i] <= kth + 1e-12)[0])
        have = {r["rid"] for r in got if r["qid"] == i}
        assert have == want


def test_knn_of_a_crowded_spot_takes_the_smallest_keys(spark, monkeypatch):
    # made-up rows: a third share one place; small blocks split their cell
    monkeypatch.setattr(NB, "CELL_ROWS", 16)
    monkeypatch.setattr(NB, "QUERY_ROWS", 8)
    df = spark.createDataFrame([(i, [0.1, 0.3] if i % 3 == 0 else [float(i), 1.0]) for i in range(150)],
                               "id long, x array<double>")
    got = NB.knn(df.filter("id % 3 = 0"), "id", "x", df, "id", "x", 3, cell_rows=16).collect()
    assert len(got) == 150 and {r["rid"] for r in got} == {0, 3, 6}
    assert NB.knn(df, "id", "x", df.limit(0), "id", "x", 3).count() == 0


def test_chains_join_across_cells(spark):
    # two made-up lines of points, one step apart within a line, dealt to many small cells
    df = spark.createDataFrame([(i, [float(i % 60), 9.0 * (i // 60)]) for i in range(120)], "pid long, x array<double>")
    got = {r["pid"]: r["label"] for r in NB.chained(df, 1.0, cell_rows=7).collect()}
    assert got == {i: 60 * (i // 60) for i in range(120)}


def test_radius_counts_equal_brute_force(spark):
    X, df = _points(spark)
    got = {r["pid"]: r["n"] for r in NB.radius_counts(df, "id", "x", 1.0, cell_rows=20).collect()}
    d = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    for i in range(len(X)):
        assert got[i] == int((d[i] <= 1.0 + 1e-12).sum())


def test_dbscan_matches_connected_cores(spark):
    X, df = _points(spark, 150, 3)
    out = {r["id"]: (r["cluster"], r["is_core"]) for r in U.dbscan(df, 0.8, 4).collect()}
    d = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    core = (d <= 0.8 + 1e-12).sum(1) >= 4
    assert all(out[i][1] == bool(core[i]) for i in range(len(X)))
    # cores within eps share a cluster; border points join an adjacent core's cluster
    for i in range(len(X)):
        for j in range(len(X)):
            if core[i] and core[j] and d[i, j] <= 0.8:
                assert out[i][0] == out[j][0]
        if not core[i]:
            near = [j for j in range(len(X)) if core[j] and d[i, j] <= 0.8]
            assert (out[i][0] == -1) == (not near)
            if near:
                assert out[i][0] in {out[j][0] for j in near}


def test_pca_and_svd_match_numpy(spark):
    X, df = _points(spark, 80, 5)
    p = U.pca(df, 2)
    cov = np.cov(X.T, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]].T
    for a, b in zip(p.components, top):
        assert abs(abs(a @ b) - 1) < 1e-8
    assert p.explained == pytest.approx(np.sort(vals)[::-1][:2].sum() / vals.sum())
    s = U.truncated_svd(df, 2)
    _, _, vt = np.linalg.svd(X, full_matrices=False)
    for a, b in zip(s.components, vt[:2]):
        assert abs(abs(a @ b) - 1) < 1e-8


def test_further_cells_return_only_rows_within_reach():
    rng = np.random.default_rng(2)
    Q, R = rng.normal(0, 1, (40, 3)), rng.normal(0, 1, (300, 3))
    q = pd.DataFrame({"qid": np.arange(40), "x": list(Q), "reach": 0.5})
    got = NB._top(20, False, True)(q, pd.DataFrame({"rid": np.arange(300), "x": list(R), "payload": 0.0}))
    d = np.sqrt(((Q[:, None] - R[None]) ** 2).sum(-1))
    want = {(i, j) for i in range(40) for j in np.argsort(d[i])[:20] if d[i, j] <= 0.5}
    assert 0 < len(want) < 800 and set(zip(got["qid"], got["rid"])) == want


def test_chains_send_few_rows_of_one_cluster_to_other_cells(spark, monkeypatch):
    sent, meet = [], NB.PointCells.meet
    monkeypatch.setattr(NB.PointCells, "meet", lambda self, q, *rest: sent.append(q.count()) or meet(self, q, *rest))
    df = spark.createDataFrame([(i, [i % 40 / 10, i // 40 / 10]) for i in range(1600)], "pid long, x array<double>")
    assert {r["label"] for r in NB.chained(df, 1.0, cell_rows=100).collect()} == {0}
    assert sum(sent) < 1600


def test_kernel_values_times_projection_are_the_kernel_features():
    L = np.random.default_rng(6).normal(0, 1, (30, 3))
    K = U._kernel(pd.Series(list(L)), L, 0.7)
    vals, vecs = np.linalg.eigh(K)
    features = K @ (vecs / np.sqrt(vals))
    assert np.allclose(features @ features.T, K)
