import pytest

from tabwright.operators.drift import column_drift

SCHEMA = "n double, c string"


def test_known_shifts_and_unknown_values(spark):
    before = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b"), (None, None)], SCHEMA)
    now = spark.createDataFrame([(3.0, "a"), (4.0, "z"), (4.0, "z"), (5.0, "b")], SCHEMA)
    got = {r["feature"]: r for r in column_drift(before, now, ["n"], ["c"]).collect()}
    assert got["n"]["shift"] == pytest.approx(3 / 4) and got["n"]["missing_before"] == pytest.approx(1 / 4)
    assert got["c"]["shift"] == pytest.approx((2 / 3 - 1 / 4 + 1 / 3 - 1 / 4 + 1 / 2) / 2)
    assert (got["n"]["unseen_rows"], got["c"]["unseen_rows"], got["c"]["missing_now"]) == (None, 2, 0.0)
    back = {r["feature"]: r["shift"] for r in column_drift(now, before, ["n"], ["c"]).collect()}
    assert back == pytest.approx({f: r["shift"] for f, r in got.items()})


def test_a_side_without_values_has_no_shift(spark):
    some = spark.createDataFrame([(1.0, "a")], SCHEMA)
    for other in (spark.createDataFrame([(None, None)], SCHEMA), some.limit(0)):
        got = {r["feature"]: r for r in column_drift(some, other, ["n"], ["c"]).collect()}
        assert got["n"]["shift"] is None and got["c"]["shift"] is None and got["c"]["unseen_rows"] == 0
