import pytest

from tabwright.operators import outliers as O
from tabwright.operators import profile as P
from tabwright.operators import encoders as E


@pytest.fixture()
def six(spark):
    return spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 100)], "x double")


def test_quartiles_fences_and_clip(six):
    f = O.fit_iqr(six, ["x"])["x"]
    assert (f.q1, f.q3, f.lo, f.hi) == pytest.approx((2.25, 4.75, -1.5, 8.5))
    clipped = [r[0] for r in O.apply_action(six, {"x": f}, "clip").collect()]
    assert max(clipped) == 8.5
    _, counts = O.count_outliers(six, O.fit_zscore(six, ["x"]))
    assert counts["x"] == 0


def test_skew_and_sd(six):
    assert P.skew_stats(six, ["x"])["x"][1] == pytest.approx(2.44247, abs=1e-5)
    d = P.describe_numeric(six).first()
    assert d["std"] == pytest.approx(39.62533, abs=1e-5)
    assert E.fit_scaler(six, ["x"], "Standard")["x"][1] == pytest.approx(36.17281, abs=1e-5)


def test_zero_iqr_flags_the_rare_value(spark):
    df = spark.createDataFrame([(0.0,)] * 9 + [(1.0,)], "x double")
    _, counts = O.count_outliers(df, O.fit_iqr(df, ["x"]))
    assert counts["x"] == 1


def test_pairwise_complete_correlation(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (None, 1.0, 5.0), (5.0, None, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(a, b): v for a, b, v, _ in P.correlation_pairs(df, ["a", "b", "c"])}
    assert r[("a", "b")] == pytest.approx(0.99340, abs=1e-5)
    assert r[("a", "c")] is None and r[("c", "c")] is None


def test_histogram_last_bin_closed_and_nulls_skipped(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    got = [r["count"] for r in P.histograms(df, ["x"], 2).collect()]
    assert got == [1, 2]


def test_constant_histogram_spans_half_units(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = P.histograms(df, ["x"], 2).collect()
    assert rows[0]["lo"] == 2.5 and rows[-1]["hi"] == 3.5 and sum(r["count"] for r in rows) == 2


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([(v,) for v in "babac"], "c string")
    assert E.fit_impute(df, {"c": "most_frequent"})["c"] == "a"


def test_describe_categorical_top_and_empty_column(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None)], "c string, e string")
    rows = {r["column"]: r for r in P.describe_categorical(df).collect()}
    assert (rows["c"]["count"], rows["c"]["unique"], rows["c"]["top"], rows["c"]["freq"]) == (4, 2, "a", 2)
    assert (rows["e"]["count"], rows["e"]["unique"], rows["e"]["top"]) == (0, 0, None)


def test_distinct_values_are_counted_column_by_column(spark, monkeypatch):
    """Counting them together would hold each row once per column."""
    df = spark.createDataFrame([(1, "a", 0.0), (1, "A", -0.0), (2, None, None), (None, "a", 1.5)], "a int, b string, c double")
    plans, kind = [], type(df)
    for name in ("collect", "first"):
        def seen(d, run=getattr(kind, name)):
            plans.append(d._jdf.queryExecution().optimizedPlan().toString())
            return run(d)
        monkeypatch.setattr(kind, name, seen)
    assert P.column_stats(df) == (4, {"a": (1, 2), "b": (1, 2), "c": (1, 2)})
    assert plans and not any("Expand" in p for p in plans)
