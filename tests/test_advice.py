import pytest

from tabwright.operators.advice import advise


def test_findings_on_a_made_up_table(spark):
    # made-up rows: b is nearly twice a, k never changes, m is half empty, code has four values
    rows = [(i % 97, 2.0 * (i % 97) + i % 2, "k", i if i % 2 else None, i % 4, "yes" if i % 10 == 0 else "no") for i in range(150)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "a long, b double, k string, m long, code int, y string")
    got = {(r["finding"], r["name"]): r for r in advise(df, "y").collect()}
    assert set(got) >= {("repeated rows", None), ("one value", "k"), ("mostly or often missing", "m"),
                        ("numbers that may be codes", "code"), ("nearly the same as another column", "b"), ("rare class", "y")}
    assert not {("few rows", None), ("many rows", None), ("many levels", "y"), ("outliers", "a")} & set(got)
    assert got["nearly the same as another column", "b"]["other"] == "a"
    assert got["rare class", "y"]["figure"] == pytest.approx(16 / 151)
    weights = [r["weight"] for r in advise(df, "y").collect()]
    assert weights == sorted(weights, reverse=True)


def test_nothing_to_mend(spark):
    df = spark.range(300).selectExpr("id % 20 + id / 1000 AS v", "id % 2 = 0 AS y")
    assert [r["finding"] for r in advise(df, "y").collect()] == ["nothing to mend"]
