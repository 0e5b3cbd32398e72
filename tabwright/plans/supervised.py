"""Supervised model jobs: default risk, loan amount and measurement grade.

Every job splits first, learns preparation on the training rows only, fits
one learner, saves the fitted pipeline for scoring and returns one row per test row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import q
from tabwright.models import adaboost, boosting, custom, mllib
from tabwright.models.base import SupervisedSplit, supervised_split
from tabwright.models.saved import keep
from tabwright.plans.common import (APPLICATION_FEATURES, APPLICATION_KEY, READINGS, cleaned_applications,
                                    measurements_dedup)
from tabwright.session import work_path

DEFAULT_TARGET = "defaulted"
AMOUNT_TARGET = "loan_amount"
GRADE_TARGET = "grade"


def default_split(spark: SparkSession, base: str, class_weight: str = "auto") -> SupervisedSplit:
    """Cleaned applications, target defaulted, stratified 80/20, preparation on train."""
    df = cleaned_applications(spark, base, columns=APPLICATION_FEATURES).table
    return supervised_split(df, DEFAULT_TARGET, APPLICATION_FEATURES, "classification", APPLICATION_KEY,
                            class_weight=class_weight)


def amount_split(spark: SparkSession, base: str, scale_encoded: bool = False) -> SupervisedSplit:
    """Cleaned applications with target loan_amount, random 80/20, preparation on train."""
    df = cleaned_applications(spark, base, AMOUNT_TARGET, "regression", columns=APPLICATION_FEATURES).table
    return supervised_split(df, AMOUNT_TARGET, APPLICATION_FEATURES, "regression", APPLICATION_KEY, scale_encoded=scale_encoded)


def grade_split(spark: SparkSession, base: str, class_weight: str = "auto") -> SupervisedSplit:
    """Deduplicated measurements with a grade, readings as features, stratified 80/20."""
    df = measurements_dedup(spark, base).filter(q(GRADE_TARGET).isNotNull())
    return supervised_split(df, GRADE_TARGET, READINGS, "classification", ["sample_id"],
                            class_weight=class_weight)


def default_rows(split: SupervisedSplit, fitted) -> DataFrame:
    """Key, actual, predicted class text and score for yes, per test row."""
    p = fitted.predict(split.test)
    return p.select(*APPLICATION_KEY, q(split.target).alias("actual"),
                    split.decode(F.col("prediction")).alias("predicted"), F.col("score").cast("double").alias("score"))


def grade_rows(split: SupervisedSplit, fitted) -> DataFrame:
    p = fitted.predict(split.test)
    return p.select("sample_id", q(split.target).alias("actual"), split.decode(F.col("prediction")).alias("predicted"))


def amount_rows(split: SupervisedSplit, fitted) -> DataFrame:
    p = fitted.predict(split.test)
    return p.select(*APPLICATION_KEY, q(split.target).cast("double").alias("actual"),
                    F.col("prediction").cast("double").alias("predicted"))


# ---------------------------------------------------------------- default risk

def cls_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Default risk by class-weighted L2 logistic regression (C = 1)."""
    s = default_split(spark, base)
    return default_rows(s, keep(s, mllib.logistic(s), "cls_logistic"))


def cls_svm(spark: SparkSession, base: str) -> DataFrame:
    """Default risk by a class-weighted RBF support-vector classifier on random Fourier features."""
    s = default_split(spark, base)
    return default_rows(s, keep(s, custom.kernel_svc(s), "cls_svm"))


def cls_decision_tree(spark: SparkSession, base: str) -> DataFrame:
    """Default risk by one class-weighted Gini tree of depth 5."""
    s = default_split(spark, base)
    return default_rows(s, keep(s, mllib.decision_tree(s), "cls_decision_tree"))


def cls_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Default risk by 100 bootstrapped class-weighted Gini trees of depth 10."""
    s = default_split(spark, base)
    return default_rows(s, keep(s, mllib.random_forest(s), "cls_random_forest"))


def cls_hist_boosting(spark: SparkSession, base: str) -> DataFrame:
    """Default risk by binned gradient boosting (255 bins, 100 rounds, 31 leaves, 20 rows per leaf)."""
    s = default_split(spark, base)
    return default_rows(s, keep(s, boosting.hist_boosting(s), "cls_hist_boosting"))


def cls_adaboost(spark: SparkSession, base: str) -> DataFrame:
    """Default risk by SAMME boosting of 50 stumps (no class weights)."""
    s = default_split(spark, base, class_weight="none")
    return default_rows(s, keep(s, adaboost.adaboost_classifier(s), "cls_adaboost"))


def cls_newton_boosting(spark: SparkSession, base: str) -> DataFrame:
    """Default risk by second-order boosting of depth-6 trees (no class weights)."""
    s = default_split(spark, base, class_weight="none")
    return default_rows(s, keep(s, boosting.newton_boosting(s), "cls_newton_boosting"))


def export_predictions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the logistic model's test rows with their cleaned features, the actual and the predicted class."""
    s = default_split(spark, base)
    fitted = keep(s, mllib.logistic(s), "export_predictions")
    out = out_dir or work_path(spark, "exported_predictions")
    rows = s.raw_test.select(*[q(c) for c in [*APPLICATION_KEY, *APPLICATION_FEATURES]], q(s.target).alias("actual"))
    guess = fitted.predict(s.test).select(*[q(c).alias(f"__{c}") for c in APPLICATION_KEY], s.decode(F.col("prediction")).alias("predicted"))
    same = [q(c).eqNullSafe(q(f"__{c}")) for c in APPLICATION_KEY]
    rows.join(guess, same).drop(*[f"__{c}" for c in APPLICATION_KEY]).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- grade

def cls_knn(spark: SparkSession, base: str) -> DataFrame:
    """Grade by majority vote of the 5 nearest training samples."""
    s = grade_split(spark, base, class_weight="none")
    return grade_rows(s, keep(s, custom.knn(s, 5), "cls_knn"))


def cls_extra_trees(spark: SparkSession, base: str) -> DataFrame:
    """Grade by 100 extremely randomised class-weighted trees of depth 10."""
    s = grade_split(spark, base)
    return grade_rows(s, keep(s, custom.extra_trees(s), "cls_extra_trees"))


def cls_gradient_boosting(spark: SparkSession, base: str) -> DataFrame:
    """Grade by log-loss gradient boosting of depth-3 trees (one tree per grade and round)."""
    s = grade_split(spark, base, class_weight="none")
    return grade_rows(s, keep(s, boosting.gradient_boosting(s), "cls_gradient_boosting"))


def cls_naive_bayes(spark: SparkSession, base: str) -> DataFrame:
    """Grade by Gaussian naive Bayes."""
    s = grade_split(spark, base, class_weight="none")
    return grade_rows(s, keep(s, mllib.naive_bayes(s), "cls_naive_bayes"))


def cls_mlp(spark: SparkSession, base: str) -> DataFrame:
    """Grade by a 64-32 relu network trained with Adam and early stopping."""
    s = grade_split(spark, base, class_weight="none")
    return grade_rows(s, keep(s, custom.mlp(s), "cls_mlp"))


# ---------------------------------------------------------------- loan amount

def reg_linear(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by ordinary least squares."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, mllib.linear(s), "reg_linear"))


def reg_ridge(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by ridge regression (alpha 1)."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, mllib.ridge(s), "reg_ridge"))


def reg_lasso(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by lasso regression (alpha 0.1)."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, mllib.lasso(s), "reg_lasso"))


def reg_elastic_net(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by elastic-net regression (alpha 0.1, l1 ratio 0.5)."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, mllib.elastic_net(s), "reg_elastic_net"))


def reg_knn(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount as the mean of the 5 nearest training rows."""
    s = amount_split(spark, base, scale_encoded=True)
    return amount_rows(s, keep(s, custom.knn(s, 5), "reg_knn"))


def reg_svr(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by epsilon-insensitive RBF regression on the standardised target."""
    s = amount_split(spark, base, scale_encoded=True)
    return amount_rows(s, keep(s, custom.kernel_svr(s), "reg_svr"))


def reg_decision_tree(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by one squared-error tree of depth 5."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, mllib.decision_tree_reg(s), "reg_decision_tree"))


def reg_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by 100 bootstrapped squared-error trees of depth 10."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, mllib.random_forest_reg(s), "reg_random_forest"))


def reg_extra_trees(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by 100 extremely randomised trees of depth 10."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, custom.extra_trees(s), "reg_extra_trees"))


def reg_gradient_boosting(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by squared-loss gradient boosting of depth-3 trees."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, boosting.gradient_boosting(s), "reg_gradient_boosting"))


def reg_hist_boosting(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by binned gradient boosting (255 bins, 100 rounds, 31 leaves, 20 rows per leaf)."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, boosting.hist_boosting(s), "reg_hist_boosting"))


def reg_adaboost(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by AdaBoost.R2 with linear loss over 50 depth-3 trees."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, adaboost.adaboost_regressor(s), "reg_adaboost"))


def reg_mlp(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by a 64-32 relu network on the standardised target."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, custom.mlp(s), "reg_mlp"))


def reg_newton_boosting(spark: SparkSession, base: str) -> DataFrame:
    """Loan amount by second-order boosting of depth-6 trees with leaf penalty 1."""
    s = amount_split(spark, base)
    return amount_rows(s, keep(s, boosting.newton_boosting(s), "reg_newton_boosting"))
