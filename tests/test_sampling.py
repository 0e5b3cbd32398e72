import math

from pyspark.sql import functions as F

from tabwright.operators import sampling as S


def _frame(spark, n=2003):
    # made-up rows: id, and a label that is 'a' for about a tenth of them
    return spark.createDataFrame([(i, "a" if i % 10 == 3 else "b") for i in range(n)], "id long, y string")


def test_split_sizes_exact_and_stratified(spark):
    df = _frame(spark)
    out = S.train_test_split(df, ["id"], "y", 0.2)
    test = out.filter(F.col("part") == "test")
    assert test.count() == math.ceil(0.2 * 2003)
    per = {r["y"]: r["count"] for r in test.groupBy("y").count().collect()}
    sizes = {r["y"]: r["count"] for r in df.groupBy("y").count().collect()}
    for k, v in per.items():
        assert abs(v - 0.2 * sizes[k]) <= 1
    assert out.count() == 2003 and out.select("id").distinct().count() == 2003


def test_split_does_not_depend_on_partitioning(spark):
    df = _frame(spark)
    a = {r["id"] for r in S.train_test_split(df, ["id"], "y").filter("part = 'test'").collect()}
    b = {r["id"] for r in S.train_test_split(df.repartition(7), ["id"], "y").filter("part = 'test'").collect()}
    assert a == b


def test_bucketed_ranks_are_exact(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_BUCKET", 100)
    df = _frame(spark)
    ranked, sizes = S.rank_within(df, "y", ["id"], "t")
    for g, n in sizes.items():
        ranks = sorted(r["__rank"] for r in ranked.filter(F.col("__g") == g).collect())
        assert ranks == list(range(n))


def test_folds_balanced(spark):
    df = _frame(spark)
    out, k = S.assign_folds(df, ["id"], "y")
    assert k == 5
    cnt = out.groupBy("y", "fold").count().collect()
    for y in ("a", "b"):
        c = [r["count"] for r in cnt if r["y"] == y]
        assert max(c) - min(c) <= 1


def test_cap_rows(spark):
    df = _frame(spark)
    assert S.cap_rows(df, ["id"], 500).count() == 500
    assert S.cap_rows(df, ["id"], 5000).count() == 2003
    assert {r.id for r in S.cap_rows(df, ["id"], 500).collect()} == {r.id for r in S.cap_rows(df, ["id"], 500).collect()}


def test_quota_rule():
    q = S.quotas({"a": 7, "b": 3}, 0.5)
    assert sum(q.values()) == 5 and abs(q["a"] - 3.5) <= 1 and abs(q["b"] - 1.5) <= 1


def test_null_classes_keep_their_rows(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_BUCKET", 100)
    # made-up rows: a twentieth has no label
    df = _frame(spark, 2000).withColumn("y", F.when(F.col("id") % 20 != 0, F.col("y")))
    out = S.train_test_split(df, ["id"], "y", 0.2)
    assert out.count() == 2000
    assert out.filter("part = 'test'").count() == 400 and out.filter("y is null and part = 'test'").count() == 20
    folds, _ = S.assign_folds(df, ["id"], "y")
    assert folds.count() == 2000 and folds.filter("y is null").select("fold").distinct().count() == 5
