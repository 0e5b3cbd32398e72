"""Operators on an empty table, a single row and all-null columns do not fail."""

import pytest

from tabwright.operators.advice import advise
from tabwright.operators import clean as C
from tabwright.operators import encoders as E
from tabwright.operators import outliers as O
from tabwright.operators import prep as PR
from tabwright.operators import profile as P
from tabwright.operators import sampling as S

SCHEMA = "id long, v double, t string, b boolean, y string, z double"

OPS = {
    "dataset_summary": lambda d: P.dataset_summary(d).collect(),
    "column_summary": lambda d: P.column_summary(d).collect(),
    "describe_numeric": lambda d: P.describe_numeric(d).collect(),
    "describe_categorical": lambda d: P.describe_categorical(d).collect(),
    "histograms": lambda d: P.histograms(d, ["v", "z"], 5).collect(),
    "box_stats": lambda d: P.box_stats(d, ["v"]),
    "correlation": lambda d: P.correlation_matrix(d, ["v", "z"]).collect(),
    "category_counts": lambda d: P.category_counts(d).collect(),
    "skewness": lambda d: P.skewness(d).collect(),
    "class_balance": lambda d: P.class_balance(d, "y").collect(),
    "insights": lambda d: advise(d, "y").collect(),
    "clean": lambda d: C.clean_table(d, "y").table.collect(),
    "fences": lambda d: O.count_outliers(d, O.fit_iqr(d, ["v", "z"])),
    "split": lambda d: S.train_test_split(d, ["id"], "y").collect(),
    "folds": lambda d: S.assign_folds(d, ["id"], "y")[0].collect(),
    "impute": lambda d: E.fit_impute(d, {"v": "median", "t": "most_frequent"}),
    "prep": lambda d: PR.fit_prep(d, PR.auto_config(d, ["v", "t", "b"]), "y", "binary", ["no", "yes"], ["id"]),
}


@pytest.fixture(scope="module")
def frames(spark):
    return {
        "empty": spark.createDataFrame([], SCHEMA),
        "one": spark.createDataFrame([(1, 2.0, "a", True, "yes", None)], SCHEMA),
        "all_null": spark.createDataFrame([(i, None, None, None, "yes" if i % 2 else "no", None) for i in range(30)],
                                          SCHEMA),
    }


@pytest.mark.parametrize("kind", ["empty", "one", "all_null"])
def test_operators_accept_degenerate_tables(frames, kind):
    for op in OPS.values():
        op(frames[kind])
