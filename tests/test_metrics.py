import pytest

from tabwright.operators import metrics as M


def test_classification_scores(spark):
    df = spark.createDataFrame(list(zip([0, 0, 0, 1, 1], [0, 0, 0, 0, 1])), "actual long, predicted long")
    s = M.classification_scores(df)
    assert s["accuracy"] == pytest.approx(0.8)
    assert s["f1_macro"] == pytest.approx(0.76190, abs=1e-5)
    assert s["balanced_accuracy"] == pytest.approx(0.75)


def test_average_precision_ties_enter_together(spark):
    df = spark.createDataFrame(list(zip(["n", "p", "p", "n", "p"], [0.9, 0.8, 0.7, 0.3, 0.2])), "y string, s double")
    assert M.average_precision(df, "y", "s", "p") == pytest.approx(0.58889, abs=1e-5)
    tied = spark.createDataFrame([("p", 1.0), ("n", 1.0)], "y string, s double")
    assert M.average_precision(tied, "y", "s", "p") == pytest.approx(0.5)


def test_regression_scores(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "actual double, predicted double")
    s = M.regression_scores(df)
    assert s["r2"] == pytest.approx(1 - 0.5 / 2.0)
    assert s["mae"] == pytest.approx(1 / 3)
