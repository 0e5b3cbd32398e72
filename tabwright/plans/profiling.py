"""Profiling jobs: summaries, statistics, distributions, advice and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.columns import is_numeric_type
from tabwright.operators.advice import advise
from tabwright.operators import outliers as O
from tabwright.operators import profile as P
from tabwright.operators.clean import drop_duplicate_rows
from tabwright.plans.common import MAIN_NUMERIC, READINGS, applications, cleaned_applications
from tabwright.session import work_path
from tabwright.sources.tables import read_table

TARGET = "defaulted"


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, columns, repeated rows, missing cells and column kinds of the measurements."""
    return P.dataset_summary(read_table(spark, base, "measurements"))


def column_summary(spark: SparkSession, base: str) -> DataFrame:
    """Type, kind, missing count and share, exact distinct count per application column."""
    return P.column_summary(applications(spark, base))


def approx_column_summary(spark: SparkSession, base: str) -> DataFrame:
    """Missing counts and sketch-based distinct counts per application column."""
    return P.approx_column_summary(applications(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, sd, min, quartiles and max of every numeric application column."""
    return P.describe_numeric(applications(spark, base))


def describe_categorical(spark: SparkSession, base: str) -> DataFrame:
    """count, distinct values, top value and its frequency of text and boolean columns."""
    return P.describe_categorical(applications(spark, base))


def missing_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Columns with missing values, worst first, top 25."""
    return P.missing_ranking(applications(spark, base))


def histograms(spark: SparkSession, base: str) -> DataFrame:
    """25 equal-width bins of each measurement reading."""
    return P.histograms(read_table(spark, base, "measurements"), READINGS, 25)


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot figures of the main numeric columns, raw and after cleaning plus clipping."""
    raw = applications(spark, base)
    clean = cleaned_applications(spark, base).table
    clipped = O.apply_action(clean, O.fit_iqr(clean, MAIN_NUMERIC), "clip")
    rows = [("raw", *r) for r in P.box_stats(raw, MAIN_NUMERIC)]
    rows += [("clean", *r) for r in P.box_stats(clipped, MAIN_NUMERIC)]
    return spark.createDataFrame(rows, "stage string, column string, q1 double, median double, q3 double, "
                                       "whisker_lo double, whisker_hi double, n_out bigint")


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r over pairwise-complete rows for every ordered pair of readings."""
    return P.correlation_matrix(read_table(spark, base, "measurements"), READINGS)


def top_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Ten most strongly correlated pairs among the first 60 numeric measurement columns."""
    return P.top_correlations(read_table(spark, base, "measurements"))


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Top eight values of each text/boolean application column with at most 30 levels."""
    return P.category_counts(applications(spark, base))


def target_distribution(spark: SparkSession, base: str) -> DataFrame:
    """loan_amount of the cleaned regression rows in 30 equal-width bins."""
    df = cleaned_applications(spark, base, "loan_amount", "regression", columns=[]).table
    return P.histograms(df, ["loan_amount"], 30).drop("column")


def skewness(spark: SparkSession, base: str) -> DataFrame:
    """Bias-corrected sample skewness of every numeric application column."""
    return P.skewness(applications(spark, base))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Class shares of the cleaned target with the imbalance verdict it implies."""
    return P.class_balance(cleaned_applications(spark, base, columns=[], stored=False).table, TARGET)


def guess_task(spark: SparkSession, base: str) -> DataFrame:
    """Task each cleaned column would define as a target."""
    return P.guess_task(cleaned_applications(spark, base).table)


def data_insights(spark: SparkSession, base: str) -> DataFrame:
    """What to mend in the raw application table before modelling defaults."""
    return advise(applications(spark, base), TARGET)


def profile_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the data-quality report sheets of the raw table; return its summary row."""
    df = applications(spark, base)
    out = out_dir or work_path(spark, "profile_report")
    nums = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    summary = P.dataset_summary(df)
    fences = O.fit_iqr(df, nums)
    rows, counts = O.count_outliers(df, fences)
    outl = spark.createDataFrame([(c, fences[c].lo, fences[c].hi, counts[c], P.missing_pct(counts[c], rows))
                                  for c in nums], "column string, lo double, hi double, n_out bigint, pct double")
    sheets = {
        "summary": summary,
        "columns": P.column_summary(df),
        "statistics": P.describe_numeric(df),
        "outliers": outl,
        "correlation": P.correlation_matrix(df, nums),
        "insights": advise(df, TARGET),
        "preview": df.limit(200),
    }
    for name, sheet in sheets.items():
        sheet.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/summary")


def dedup_measurements(spark: SparkSession, base: str) -> DataFrame:
    return drop_duplicate_rows(read_table(spark, base, "measurements"))

