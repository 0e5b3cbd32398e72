import math

from pyspark.sql import functions as F

from tabwright.functions.columns import category_text, nan_to_null, parse_decimal


def test_parse_decimal_rejects_separators_suffixes_and_hex(spark):
    texts = ["1", " 2 ", "1e3", "1d", "0x1p3", "1,000", "1_000", None, "-.5", "7.12e2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [1.0, 2.0, 1000.0, None, None, None, None, None, -0.5, 712.0]


def test_category_text(spark):
    df = spark.createDataFrame([(3.0, True, 7), (2.5, False, None), (None, None, 1)], "d double, b boolean, i long")
    got = [tuple(r) for r in df.select(category_text(F.col("d"), df.schema["d"].dataType),
                                       category_text(F.col("b"), df.schema["b"].dataType),
                                       category_text(F.col("i"), df.schema["i"].dataType)).collect()]
    assert got == [("3", "True", "7"), ("2.5", "False", None), (None, None, "1")]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "x double")
    got = [r[0] for r in df.select(nan_to_null(F.col("x"))).collect()]
    assert got[0] is None and got[1] == 1.0 and got[2] is None
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)
