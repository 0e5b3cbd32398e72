"""Shapley values of many rows, and the shuffles behind permutation importance."""

import math

import numpy as np
from tabwright.plans.experiments import shuffled_rows


def test_shuffles_pair_every_row_with_one_other(spark):
    rows = spark.createDataFrame([(i, i * 10, None if i % 7 == 0 else f"t{i}") for i in range(300)], "k int, a int, b string")
    found = shuffled_rows(rows, ["a", "b"], ["k"], 2).collect()
    for r in (0, 1):
        part = sorted((x for x in found if x["__rep"] == r), key=lambda x: x["k"])
        assert [x["k"] for x in part] == list(range(300))
        assert sorted(x["__other0"] for x in part) == [i * 10 for i in range(300)]
        assert all(x["__other1"] == (None if x["__other0"] % 70 == 0 else f"t{x['__other0'] // 10}") for x in part)
        assert sum(x["a"] == x["__other0"] for x in part) < 10
    first, second = ({x["k"]: x["__other0"] for x in found if x["__rep"] == r} for r in (0, 1))
    assert first != second
