"""Metric jobs over fixed-rule predictions and the measurement grades.

The fixed rules (a debt-ratio threshold, a share of income) stand in for a
model so that every metric can be checked against an exact answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwright.functions.columns import q
from tabwright.operators import metrics as M
from tabwright.operators import outliers as O
from tabwright.operators import profile as P
from tabwright.operators.clean import drop_duplicate_rows
from tabwright.operators.silhouettes import silhouette
from tabwright.plans.common import (APPLICATION_KEY, READINGS, applications, cleaned_applications,
                                    complete_readings, measurements_dedup, standardized)
from tabwright.sources.tables import read_table

TARGET = "defaulted"


def rule_predictions(spark: SparkSession, base: str) -> DataFrame:
    """actual = defaulted; predicted yes when debt_ratio > 0.5; score = debt_ratio (NULL as 0)."""
    df = cleaned_applications(spark, base, columns=["debt_ratio"]).table
    return df.select(*APPLICATION_KEY, q(TARGET).alias("actual"),
                     F.when(F.coalesce(q("debt_ratio") > 0.5, F.lit(False)), "yes").otherwise("no").alias("predicted"),
                     F.coalesce(q("debt_ratio"), F.lit(0.0)).alias("score"))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every (actual, predicted) pair over the union of classes, zeros included."""
    return M.confusion_frame(spark, M.confusion_counts(rule_predictions(spark, base)))


def classification_scores(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, macro F1 and balanced accuracy of the rule predictions."""
    s = M.classification_scores(rule_predictions(spark, base))
    return spark.createDataFrame([(s["accuracy"], s["f1_macro"], s["balanced_accuracy"])],
                                 "accuracy double, f1_macro double, balanced_accuracy double")


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    """Average precision of the rule score with the minority class as positive."""
    counts = P.class_counts(cleaned_applications(spark, base, columns=[], stored=False).table, TARGET)
    positive = min(counts, key=lambda t: (t[1], t[0]))[0]
    ap = M.average_precision(rule_predictions(spark, base), "actual", "score", positive)
    return spark.createDataFrame([(positive, ap)], "positive string, ap double")


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with the three summary rows."""
    rows = M.report_rows(M.confusion_counts(rule_predictions(spark, base)))
    return spark.createDataFrame(rows, "label string, precision double, recall double, f1 double, support bigint")


def income_rule(spark: SparkSession, base: str) -> DataFrame:
    """actual = loan_amount, predicted = 0.35 * annual_income on deduplicated complete rows."""
    df = drop_duplicate_rows(applications(spark, base))
    df = df.filter(q("loan_amount").isNotNull() & q("annual_income").isNotNull())
    return df.select(*APPLICATION_KEY, q("loan_amount").alias("actual"),
                     (F.lit(0.35) * q("annual_income")).alias("predicted"))


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """R squared, RMSE and MAE of the income rule."""
    s = M.regression_scores(income_rule(spark, base))
    return spark.createDataFrame([(s["n"], s["r2"], s["rmse"], s["mae"])], "n bigint, r2 double, rmse double, mae double")


def actual_vs_predicted(spark: SparkSession, base: str) -> DataFrame:
    """Pairs with the shared plotting range (min and max over both columns)."""
    df = income_rule(spark, base)
    r = df.agg(F.least(F.min("actual"), F.min("predicted")).alias("lo"),
               F.greatest(F.max("actual"), F.max("predicted")).alias("hi")).first()
    return df.select("*", F.lit(r["lo"]).alias("lo"), F.lit(r["hi"]).alias("hi"))


def graded_points(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated measurements with a grade and all readings, standardised."""
    df = complete_readings(measurements_dedup(spark, base)).filter(q("grade").isNotNull())
    return standardized(df, READINGS, ["sample_id", "grade"])


def silhouette_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean Euclidean silhouette of the standardised readings grouped by grade."""
    s = silhouette(graded_points(spark, base), READINGS, "grade")
    return spark.createDataFrame([(s["n"], s["k"], s["silhouette"])], "n bigint, n_labels bigint, silhouette double")


def cluster_separation_scores(spark: SparkSession, base: str) -> DataFrame:
    """Davies-Bouldin and Calinski-Harabasz of the readings grouped by grade."""
    s = M.cluster_separation(graded_points(spark, base), READINGS, "grade")
    return spark.createDataFrame([(s["davies_bouldin"], s["calinski_harabasz"])],
                                 "davies_bouldin double, calinski_harabasz double")


def _graded_labels(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "measurements")
    return df.withColumn("label", F.coalesce(q("grade"), F.lit("-1")))


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Rows per label (NULL grade as noise -1), cluster count and noise count."""
    g = _graded_labels(spark, base).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return g.select("label", "n",
                    F.sum(F.when(F.col("label") != "-1", 1).otherwise(0)).over(w).cast("long").alias("n_clusters"),
                    F.coalesce(F.sum(F.when(F.col("label") == "-1", F.col("n"))).over(w), F.lit(0)).cast("long")
                    .alias("n_noise"))


def cluster_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows and mean unscaled reading per label, rounded half-even to 2 places."""
    return (_graded_labels(spark, base).groupBy("label")
            .agg(F.count(F.lit(1)).alias("n"), *[F.bround(F.avg(q(c)), 2).alias(c) for c in READINGS]))


def anomaly_summary(spark: SparkSession, base: str, top: int = 50) -> DataFrame:
    """Rows outside any reading's IQR fences: total count, share, and the first 50 by sample_id."""
    df = measurements_dedup(spark, base)
    fences = O.fit_iqr(df, READINGS)
    flag = F.lit(False)
    for c in READINGS:
        flag = flag | O.is_out(q(c), fences[c])
    r = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(flag).alias("n")).first()
    pct = P.missing_pct(int(r["n"]), int(r["rows"]))
    return (df.filter(flag).select("sample_id").orderBy("sample_id").limit(top)
            .select("sample_id", F.lit(int(r["n"])).cast("long").alias("n_anomalies"), F.lit(pct).alias("pct")))
