"""Outlier jobs over the cleaned application table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import is_numeric_type, q
from tabwright.operators import outliers as O
from tabwright.operators.profile import missing_pct
from tabwright.operators.sampling import train_test_split
from tabwright.plans.common import APPLICATION_KEY, MAIN_NUMERIC, cleaned_applications

TARGET = "defaulted"
APPROX_ACCURACY = 10_000  # rank error at most n / 10,000


def _fences_frame(spark: SparkSession, df: DataFrame, fences: dict) -> DataFrame:
    _, counts = O.count_outliers(df, fences)
    rows = [(c, f.q1, f.q3, f.lo, f.hi, counts[c]) for c, f in fences.items()]
    return spark.createDataFrame(rows, "column string, q1 double, q3 double, lo double, hi double, n_out bigint")


def iqr_fences(spark: SparkSession, base: str) -> DataFrame:
    """Interquartile fences (k = 1.5) and outlier counts of the main numeric columns."""
    df = cleaned_applications(spark, base, columns=MAIN_NUMERIC).table
    return _fences_frame(spark, df, O.fit_iqr(df, MAIN_NUMERIC))


def approx_iqr_fences(spark: SparkSession, base: str) -> DataFrame:
    """Interquartile fences from bounded-error quantile sketches, for very large tables."""
    df = cleaned_applications(spark, base, columns=MAIN_NUMERIC).table
    return _fences_frame(spark, df, O.fit_iqr(df, MAIN_NUMERIC, approx_accuracy=APPROX_ACCURACY))


def zscore_fences(spark: SparkSession, base: str) -> DataFrame:
    """Mean +/- 3 sample standard deviations and outlier counts of the main numeric columns."""
    df = cleaned_applications(spark, base, columns=MAIN_NUMERIC).table
    fences = O.fit_zscore(df, MAIN_NUMERIC)
    _, counts = O.count_outliers(df, fences)
    rows = [(c, f.mean, f.sd, f.lo, f.hi, counts[c]) for c, f in fences.items()]
    return spark.createDataFrame(rows, "column string, mean double, sd double, lo double, hi double, n_out bigint")


def outlier_counts(spark: SparkSession, base: str, method: str = "iqr") -> DataFrame:
    """IQR outliers in every numeric non-target column, as a count and a share of all rows."""
    df = cleaned_applications(spark, base).table
    cols = [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name != TARGET]
    fences = O.fit_fences(df, cols, method)
    rows, counts = O.count_outliers(df, fences)
    out = [(c, counts[c], missing_pct(counts[c], rows)) for c in cols]
    return spark.createDataFrame(out, "column string, n_out bigint, pct double")


def _acted(spark: SparkSession, base: str, action: str) -> DataFrame:
    df = cleaned_applications(spark, base, columns=MAIN_NUMERIC).table
    fences = O.fit_iqr(df, MAIN_NUMERIC, with_median=(action == "median"))
    out = O.apply_action(df, fences, action)
    if action == "remove":
        return out.select(*APPLICATION_KEY)
    return out.select(*APPLICATION_KEY, *[q(c).cast("double").alias(c) for c in MAIN_NUMERIC])


def outlier_clip(spark: SparkSession, base: str) -> DataFrame:
    """Outlying values clamped to their interquartile fences."""
    return _acted(spark, base, "clip")


def outlier_median_replace(spark: SparkSession, base: str) -> DataFrame:
    """Outlying values replaced by the column median taken before replacement."""
    return _acted(spark, base, "median")


def outlier_to_null(spark: SparkSession, base: str) -> DataFrame:
    """Outlying values turned into NULL for later imputation."""
    return _acted(spark, base, "nan")


def outlier_row_removal(spark: SparkSession, base: str) -> DataFrame:
    """Rows outlying in any main numeric column removed; fences from the same input."""
    return _acted(spark, base, "remove")


def train_only_outlier_fences(spark: SparkSession, base: str) -> DataFrame:
    """Stratified 80/20 split, fences for annual_income learned on train, clipped on both sides."""
    df = cleaned_applications(spark, base, columns=["annual_income"]).table
    split = train_test_split(df, APPLICATION_KEY, TARGET, 0.2)
    train = split.filter(F.col("part") == "train")
    f = O.fit_iqr(train, ["annual_income"])["annual_income"]
    x = q("annual_income")
    res = (split.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(O.is_out(x, f)).alias("n_clipped"),
        F.avg(O.clip_expr(x, f)).alias("mean_clipped"))
        .select("part", "n_rows", "n_clipped", F.lit(f.lo).alias("lo"), F.lit(f.hi).alias("hi"),
                F.bround("mean_clipped", 6).alias("mean_clipped")))
    return res.orderBy("part")


def isolation_outlier_removal(spark: SparkSession, base: str, contamination: float = 0.05) -> DataFrame:
    """Drop the most anomalous 5% of rows by an isolation forest over the main numeric columns.

    The forest sees a copy with NULLs replaced by column medians; kept rows
    keep their original values.
    """
    from tabwright.functions.columns import row_hash
    from tabwright.models.unsupervised import isolation_forest
    from tabwright.session import materialize

    df = cleaned_applications(spark, base, columns=MAIN_NUMERIC, stored=False).table
    df = materialize(df.withColumn("__id", row_hash("row-id", APPLICATION_KEY)))
    meds = O.quantiles(df, MAIN_NUMERIC, (0.5,))
    x = F.array(*[F.coalesce(q(c).cast("double"), F.lit(meds[c][0])) for c in MAIN_NUMERIC])
    scored = isolation_forest(df.select(F.col("__id").alias("id"), x.alias("x")), 100, 256, contamination)
    kept = df.join(scored.filter(~F.col("is_anomaly")).select(F.col("id").alias("__id")), "__id")
    return kept.select(*APPLICATION_KEY)
