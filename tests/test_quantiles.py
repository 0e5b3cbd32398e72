import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.operators.quantiles import exact_quantiles

PROBS = (0.0, 0.05, 0.25, 0.5, 0.75, 0.951, 1.0)


@pytest.mark.parametrize("accuracy", [10_000, 40])
def test_equal_to_percentile(spark, accuracy):
    # made-up columns: nearly all distinct, heavy ties, one third a single value, few values, none
    rng = np.random.default_rng(5)
    rows = [(float(rng.lognormal()), float(rng.integers(0, 9)), 7.0 if i % 3 else float(rng.normal()),
             float(i) if i < 3 else None, None) for i in range(4001)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").cache()
    got = exact_quantiles(df, {c: F.col(c) for c in df.columns}, PROBS, accuracy)
    for c in df.columns:
        want = df.agg(F.percentile(c, F.array(*[F.lit(p) for p in PROBS]))).first()[0]
        assert got[c] == (pytest.approx(want, rel=1e-12) if want else [None] * len(PROBS))


def test_empty_table(spark):
    df = spark.createDataFrame([], "a double")
    assert exact_quantiles(df, {"a": F.col("a")}, (0.5,)) == {"a": [None]}
    assert exact_quantiles(df, {}, (0.5,)) == {}
