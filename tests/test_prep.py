import pytest
from pyspark.sql import functions as F

from tabwright.operators import encoders as E
from tabwright.operators import prep as PR
from tabwright.sources.model_store import prep_from_json, prep_to_json


def _train(spark):
    # made-up training rows: a numeric column with gaps and skew, a level column, a binary target
    rows = [(i, float(i % 7) if i % 9 else None, ["x", "y", "z"][i % 3], "yes" if i % 4 == 0 else "no")
            for i in range(60)]
    return spark.createDataFrame(rows, "id long, v double, lev string, y string")


def test_auto_config_rules(spark):
    cfg = {p.column: p for p in PR.auto_config(_train(spark), ["v", "lev"])}
    assert cfg["v"].impute == "median" and cfg["v"].indicator
    assert cfg["lev"].encode == "onehot" and cfg["lev"].impute == "most_frequent"


def test_fit_on_train_only(spark):
    train = _train(spark)
    cfg = PR.auto_config(train, ["v", "lev"])
    m1 = PR.fit_prep(train, cfg, "y", "binary", ["no", "yes"], ["id"])
    other = spark.createDataFrame([(1000, 1e9, "w", "no")], "id long, v double, lev string, y string")
    out = m1.transform(other, keep=["id"], vector=None, array="x").first()["x"]
    assert len(out) == len(m1.names)
    m2 = PR.fit_prep(train, cfg, "y", "binary", ["no", "yes"], ["id"])
    assert m1.scale_params == m2.scale_params and m1.fill == m2.fill
    # the unseen level gives zeros in every one-hot column
    lev_cols = [i for i, o in enumerate(m1.outputs) if o.source == "lev"]
    assert all(out[i] == 0.0 for i in lev_cols)


def test_prep_json_round_trip(spark):
    train = _train(spark)
    cfg = [PR.ColumnPrep("v", "numeric", "mean", "Robust", None, True),
           PR.ColumnPrep("lev", "categorical", "most_frequent", "None", "target", False)]
    m = PR.fit_prep(train, cfg, "y", "binary", ["no", "yes"], ["id"])
    back = prep_from_json(prep_to_json(m))
    a = m.transform(train, keep=["id"], vector=None, array="x").orderBy("id").collect()
    b = back.transform(train, keep=["id"], vector=None, array="x").orderBy("id").collect()
    assert [r["x"] for r in a] == [r["x"] for r in b]


def test_target_encoding_formula(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("b", 1.0), (None, 0.0)], "c string, y double")
    levels, m = E.fit_target_encoding(df, "c", F.col("y"))
    table = {r["level"]: r["value"] for r in levels.collect()}
    v = 0.25  # population variance of y
    lam_a = 2 * v / (2 * v + 0.25)
    assert m == pytest.approx(0.5)
    assert table["a"] == pytest.approx(lam_a * 0.5 + (1 - lam_a) * 0.5)
    assert table["b"] == pytest.approx(1.0)
    assert table[None] == pytest.approx(0.0)
    new = spark.createDataFrame([(1, "b"), (2, None), (3, "z")], "id long, c string")
    got = {r["id"]: r["c_te"] for r in E.apply_target_encoding(new, "c", levels, m, ["id"], "c_te").collect()}
    assert got == pytest.approx({1: 1.0, 2: 0.0, 3: 0.5})
    assert E.apply_target_encoding(new, "c", *E.fit_target_encoding(df.limit(0), "c", F.col("y")), ["id"], "c_te").first()["c_te"] is None


def test_a_million_levels_are_encoded(spark):
    df = spark.range(1_000_000).select(F.format_string("%07d", "id").alias("level"), (F.col("id") % 2).alias("y"), "id")
    df = df.union(spark.createDataFrame([(None, 1, -1)], "level string, y long, id long"))
    codes = E.fit_ordinal(df, "level")
    found = E.ordinal(df, {"level": codes}, ["id"])
    assert found.filter("level_code = id").count() == 1_000_000 and found.filter("level_code IS NULL").count() == 1
    unseen = spark.createDataFrame([("new", 0)], "level string, value long")
    assert [tuple(r) for r in E.ordinal(unseen, {"level": codes}, ["value"]).collect()] == [(0, -1.0)]
    table, mean = E.fit_target_encoding(df, "level", F.col("y"))
    found = E.apply_target_encoding(df, "level", table, mean, ["y"], "te")
    assert found.count() == 1_000_001 and found.filter("abs(te - y) > 1e-9").count() == 0


def test_manual_config_merge():
    auto = [PR.ColumnPrep("n", "numeric", "median", "Standard", None, False),
            PR.ColumnPrep("c", "categorical", "most_frequent", "None", "onehot", False),
            PR.ColumnPrep("d", "categorical", "most_frequent", "None", "onehot", False)]
    ov = [{"column_name": "n", "kind": None, "impute": "mean", "scale": None, "encode": "onehot", "indicator": True},
          {"column_name": "c", "kind": None, "impute": None, "scale": None, "encode": "hashing", "indicator": None},
          {"column_name": "d", "kind": "drop", "impute": None, "scale": None, "encode": None, "indicator": None}]
    got = {p.column: p for p in PR.manual_config(auto, ov)}
    assert got["n"].impute == "mean" and got["n"].encode is None and got["n"].indicator
    assert got["c"].encode == "onehot" and "d" not in got
