from tabwright.operators.clean import CleanConfig, clean_table, detect_useless_columns, override_kinds
from tabwright.functions.columns import normalize_missing


def test_clean_table_steps_and_audit(spark):
    # made-up rows with a repeated row, a mostly-empty column, text numbers and a missing target
    rows = [(i, f"{i}", None if i % 10 else "x", "yes" if i % 3 else "no", float(i)) for i in range(30)]
    rows += [rows[0], (99, "n/a", None, None, float("nan"))]
    df = normalize_missing(spark.createDataFrame(rows, "id long, num string, sparse string, y string, v double"))
    cr = clean_table(df, "y", CleanConfig())
    audit = {(a[0], a[1]): a[2] for a in cr.audit}
    assert audit[("coerce", "num")] == 1
    assert audit[("dedupe", None)] == 1
    assert audit[("drop_sparse", "sparse")] == 28
    assert audit[("drop_missing_target", None)] == 1
    assert cr.table.count() == 30 and "sparse" not in cr.table.columns
    assert dict(cr.table.dtypes)["num"] == "double"
    assert cr.before["rows"] == 32 and cr.after["rows"] == 30


def test_useless_columns_edges(spark):
    rows = [(i, i % 2, "c", float(i)) for i in range(21)]
    df = spark.createDataFrame(rows, "id long, two long, k string, f double")
    got = {r["column"]: r["reason"] for r in detect_useless_columns(df)}
    assert got == {"id": "id", "k": "constant"}
    few = spark.createDataFrame([(i,) for i in range(20)], "id long")
    assert detect_useless_columns(few) == []


def test_override_kinds(spark):
    df = spark.createDataFrame([(" 3 ", 3, True)], "t string, n long, b boolean")
    out = override_kinds(df, {"t": "numeric", "n": "categorical", "b": "drop", "zz": "numeric"})
    assert out.columns == ["t", "n"] and tuple(out.first()) == (3.0, "3")


def test_clean_table_with_outlier_step(spark):
    # made-up rows: one value far above the rest
    rows = [(i, float(i % 5), "a" if i % 2 else "b") for i in range(40)] + [(99, 1000.0, "a")]
    df = spark.createDataFrame(rows, "id long, v double, y string")
    clipped = clean_table(df, "y", CleanConfig(outlier_method="iqr", outlier_action="clip", outlier_cols=("v",)))
    assert ("outliers", "v", 1) in clipped.audit and clipped.table.agg({"v": "max"}).first()[0] == 6.0
    removed = clean_table(df, "y", CleanConfig(outlier_method="iqr", outlier_action="remove", outlier_cols=("v",)))
    assert removed.table.count() == 40 and ("outliers", None, 1) in removed.audit


def test_train_only_fences_never_drop_test_rows(spark):
    from tabwright.operators.outliers import train_only
    train = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 100)], "x double")
    test = spark.createDataFrame([(500.0,), (3.0,)], "x double")
    tr, te, f = train_only(train, test, ["x"], action="remove")
    assert tr.count() == 5 and te.count() == 2
    tr, te, f = train_only(train, test, ["x"], action="clip")
    assert sorted(r[0] for r in te.collect()) == [3.0, 8.5]
