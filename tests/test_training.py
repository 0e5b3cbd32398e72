"""The training call, synthetic rows and the verdicts on saved models, on made-up tables with known answers."""

import json
from datetime import datetime

import numpy as np
import pytest
from tabwright.plans import experiments, supervised
from tabwright.sources.model_store import latest_records


@pytest.fixture(scope="module")
def table(spark):
    # made-up rows: the class follows x1, a tenth of the rows lies far out, a quarter is of class b
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        b = i % 4 == 0
        far = 60.0 if i % 10 == 3 else 0.0
        rows.append((i, float(rng.normal(3 if b else 0, 0.7) + far), None if i % 17 == 0 else float(rng.normal()), "b" if b else "a"))
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, y string")


def test_diagnosis_of_saved_models(spark):
    def record(name, task, metric, **scores):
        return (len(name), datetime(2024, 1, 1), json.dumps({"model_name": name, "algorithm": "A", "task": task, "main_metric": metric, "metrics": scores}))

    rows = [record("over", "classification", "Accuracy", **{"Train score": 0.9, "Accuracy": 0.7, "Fit": "ok"}),
            record("under", "regression", "R2", **{"Train score": 0.2, "R2": 0.2}), record("ok", "regression", "R2", **{"Train score": 1, "R2": 0.9}),
            record("text", "regression", "R2", **{"Train score": "0.9", "R2": 0.9}), record("unknown", "classification", "X", **{"Train score": 1, "X": 1})]
    latest, _ = latest_records(spark.createDataFrame(rows, "record_id long, saved_at timestamp, meta_json string"))
    found = experiments.diagnose(latest, spark.createDataFrame([("Accuracy", 0.6)], "metric string, baseline double"))
    assert {r["model_name"]: r["fit"] for r in found.collect()} == {"over": "over", "under": "under", "ok": "ok", "text": None, "unknown": None}


def test_linear_importance_ranks_all_readings(spark, small):
    rows = experiments.linear_importance(spark, small).orderBy("rank").collect()
    assert sorted(r["feature"] for r in rows) == [f"f{i:02d}" for i in range(1, 11)]
    assert [r["importance"] for r in rows] == sorted((r["importance"] for r in rows), reverse=True)


def test_neighbours_rank_loan_amounts(spark, small):
    rows = supervised.reg_knn(spark, f"{small}/../sf0.01").toPandas()
    assert rows.actual.rank().corr(rows.predicted.rank()) >= 0.5
