"""How far the columns of new rows have moved from those of earlier rows.

Both sides are first counted per column and value, so a value that fills
much of a table costs one row. Cumulative shares come from ranges of values:
each range adds up its own part on top of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import category_text, q, to_number
from tabwright.session import materialize


def _values(df: DataFrame, numeric: list[str], other: list[str], side: str) -> DataFrame:
    """feature, number, text and a 1 for the side that each value comes from."""
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    cells = [F.struct(F.lit(c).alias("feature"), to_number(q(c), df.schema[c].dataType).alias("number"), text.alias("text")) for c in numeric]
    cells += [F.struct(F.lit(c).alias("feature"), number.alias("number"), category_text(q(c), df.schema[c].dataType).alias("text")) for c in other]
    return df.select(F.explode(F.array(*cells)).alias("cell")).select(
        "cell.*", *[F.lit(int(side == s)).alias(s) for s in ("before", "now")])


def _running(counts: DataFrame) -> DataFrame:
    """``counts`` of numbers with both sides added up from the smallest number of the feature."""
    ranges = materialize(counts.repartitionByRange("feature", "number").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranges.groupBy("feature", "part").agg(F.sum("before").alias("b"), F.sum("now").alias("n"))
    start = parts.select("feature", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("b", "n")])
    inside = Window.partitionBy("feature", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    sums = ranges.select("feature", "part", *[F.sum(c).over(inside).alias(c) for c in ("before", "now")])
    return sums.join(start, ["feature", "part"]).select("feature", (F.col("before") + F.col("b")).alias("before"), (F.col("now") + F.col("n")).alias("now"))


def column_drift(before: DataFrame, now: DataFrame, numeric: list[str], other: list[str]) -> DataFrame:
    """Per column: share of missing values on both sides, shift, and rows of ``now`` with values unknown before.

    The shift of a numeric column is the largest gap between the two cumulative distributions, that of
    any other column half the sum of all differences in share. It lies between 0 and 1, and is null where a
    side has no value. Only non-numeric columns count unknown values. A side without rows has null shares.
    """
    counts = materialize(_values(before, numeric, other, "before").unionByName(_values(now, numeric, other, "now"))
                         .groupBy("feature", "number", "text").agg(F.sum("before").alias("before"), F.sum("now").alias("now")))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()

    def total(side: str) -> list[Column]:
        return [F.sum(side).alias(f"{side}_rows"), F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"{side}_known")]

    totals = counts.groupBy("feature").agg(
        *total("before"), *total("now"),
        F.sum(F.when(F.col("text").isNotNull(), F.when(F.col("before") == 0, F.col("now")).otherwise(0))).alias("unseen"))
    gap = F.abs(F.try_divide("before", "before_known") - F.try_divide("now", "now_known"))
    steps = _running(counts.filter("number IS NOT NULL")).join(totals.select("feature", "before_known", "now_known"), "feature")
    shares = counts.filter("text IS NOT NULL").join(totals.select("feature", "before_known", "now_known"), "feature")
    shift = steps.groupBy("feature").agg(F.max(gap).alias("shift")).unionByName(
        shares.groupBy("feature").agg(F.when(F.count(gap) > 0, F.least(F.sum(gap) / 2, F.lit(1.0))).alias("shift")))
    missing = [(1 - F.try_divide(f"{s}_known", f"{s}_rows")).alias(f"missing_{s}") for s in ("before", "now")]
    unseen = F.when(F.col("feature").isin(other), F.coalesce("unseen", F.lit(0))).alias("unseen_rows")
    return totals.join(shift, "feature", "left").select("feature", *missing, "shift", unseen)
