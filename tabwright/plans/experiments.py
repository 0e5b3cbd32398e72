"""Model comparison, cross-validation, saving, scoring and explanation jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import q
from tabwright.models import boosting, custom, mllib
from tabwright.models.base import SupervisedSplit, prepare_pair
from tabwright.models.training import LOW_R2, OVERFIT_GAP, Recipe, class_scores, compare, fit_label, reg_scores
from tabwright.operators import metrics as M
from tabwright.operators import sampling as S
from tabwright.plans.common import (APPLICATION_FEATURES, APPLICATION_KEY, MEASUREMENT_KEY, READINGS, cleaned_applications,
                                    measurements_dedup)
from tabwright.plans.splits import metric_baseline
from tabwright.plans.supervised import default_split
from tabwright.session import materialize, work_path
from tabwright.sources import model_store as MS
from tabwright.sources.tables import is_written, read_table

CV_MAX_ROWS = 20_000

CLASSIFIERS = {
    "Logistic Regression": (mllib.logistic, True),
    "KNN": (custom.knn, False),
    "SVM": (custom.kernel_svc, True),
}
REGRESSORS = {
    "Linear Regression": mllib.linear,
    "Ridge": mllib.ridge,
    "Lasso": mllib.lasso,
}


def fold_pairs(split: SupervisedSplit) -> list[SupervisedSplit]:
    """Cross-validation folds over the training rows, each with its own preparation.

    Folds are stratified for classification; preparation and class weights
    are refit on the other folds. The prepared pairs are shared by every
    algorithm that is compared.
    """
    strat = split.target if split.task == "classification" else None
    folds, k = S.assign_folds(split.raw_train, split.key_cols, strat, salt="cv-folds")
    folds = materialize(folds)
    cw = "auto" if split.class_weights else "none"
    pairs = []
    for f in range(k):
        tr = folds.filter(F.col("fold") != f).drop("fold")
        va = folds.filter(F.col("fold") == f).drop("fold")
        pairs.append(prepare_pair(tr, va, split.target, split.features, split.task, split.key_cols, cw))
    return pairs


def cross_val(pairs: list[SupervisedSplit], learner, metric: str) -> list[float | None]:
    """Validation score per fold; a failing fold scores None."""
    out = []
    for pair in pairs:
        try:
            fitted = learner(pair)
            if pair.task == "classification":
                out.append(class_scores(pair, fitted, pair.test, with_pr_auc=False)[metric])
            else:
                out.append(reg_scores(fitted, pair.test)["r2"])
        except Exception:  # a failing fold is reported with a null score
            out.append(None)
    return out


def _mean_or_none(scores: list[float | None]) -> float | None:
    return float(np.mean(scores)) if scores and all(s is not None for s in scores) else None


# ---------------------------------------------------------------- leaderboards

def _table(spark: SparkSession, rows: list[dict], columns: str) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], columns)


def _classifier_board(df: DataFrame, target: str, features: list[str], key: list[str], out: str) -> list[dict]:
    small = df.count() <= CV_MAX_ROWS
    rows, split = compare(df, target, features, "classification", key, {n: f for n, (f, _) in CLASSIFIERS.items()},
                          Recipe(cross_validate=small), out)
    return [r if "error" in r else {**r, "class_weight": bool(split.class_weights) and CLASSIFIERS[r["algorithm"]][1]} for r in rows]


def supervised_leaderboard(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Logistic regression, kNN and SVM for defaulted, ranked by test macro F1."""
    df = cleaned_applications(spark, base, columns=APPLICATION_FEATURES).table
    rows = _classifier_board(df, "defaulted", APPLICATION_FEATURES, APPLICATION_KEY, out_dir or work_path(spark, "supervised_leaderboard"))
    return _table(spark, rows, "algorithm string, accuracy double, f1_macro double, balanced_accuracy double, pr_auc double, "
                               "train_score double, gap double, fit string, cv_mean double, class_weight boolean, error string")


def grade_leaderboard(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Logistic regression, kNN and SVM for the measurement grade, ranked by the key metric."""
    df = measurements_dedup(spark, base).filter(q("grade").isNotNull())
    rows = _classifier_board(df, "grade", READINGS, MEASUREMENT_KEY, out_dir or work_path(spark, "grade_leaderboard"))
    return _table(spark, rows, "algorithm string, accuracy double, f1_macro double, balanced_accuracy double, "
                               "train_score double, gap double, fit string, cv_mean double, class_weight boolean, error string")


def regression_leaderboard(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Least squares, ridge and lasso for loan_amount, ranked by test R squared."""
    df = cleaned_applications(spark, base, "loan_amount", "regression", columns=APPLICATION_FEATURES).table
    rows, _ = compare(df, "loan_amount", APPLICATION_FEATURES, "regression", APPLICATION_KEY, REGRESSORS,
                      Recipe(cross_validate=df.count() <= CV_MAX_ROWS), out_dir or work_path(spark, "regression_leaderboard"))
    return _table(spark, rows, "algorithm string, r2 double, rmse double, mae double, train_score double, gap double, fit string, "
                               "cv_mean double, error string")


def train_chosen_classifiers(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Three chosen classifiers for defaulted with clipped incomes and debts, synthetic minority rows and a quarter of the rows as test."""
    df = cleaned_applications(spark, base, columns=APPLICATION_FEATURES).table
    chosen = {"logistic": lambda s: mllib.logistic(s, C=0.5), "random_forest": lambda s: mllib.random_forest(s, 50, 12),
              "newton_boosting": lambda s: boosting.newton_boosting(s, 50, 0.2)}
    recipe = Recipe("pr_auc", 0.25, ("annual_income", "debt_ratio"), smote=True, cross_validate=True)
    rows, _ = compare(df, "defaulted", APPLICATION_FEATURES, "classification", APPLICATION_KEY, chosen, recipe,
                      out_dir or work_path(spark, "chosen_classifiers"))
    return _table(spark, rows, "algorithm string, accuracy double, f1_macro double, balanced_accuracy double, pr_auc double, "
                               "train_score double, gap double, fit string, cv_mean double, n_train bigint, n_test bigint, "
                               "n_synthetic bigint, error string")


def train_without_outliers(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Three chosen grade classifiers, trained without the rows that an isolation forest flags; all test rows stay."""
    df = measurements_dedup(spark, base).filter(q("grade").isNotNull())
    chosen = {"knn": lambda s: custom.knn(s, 15), "svm": mllib.linear_svm,
              "mlp": lambda s: custom.mlp(s, (32, 16), activation="tanh")}
    rows, _ = compare(df, "grade", READINGS, "classification", MEASUREMENT_KEY, chosen,
                      Recipe("balanced_accuracy", 0.3, contamination=0.05), out_dir or work_path(spark, "without_outliers"))
    return _table(spark, rows, "algorithm string, accuracy double, f1_macro double, balanced_accuracy double, train_score double, "
                               "gap double, fit string, n_train bigint, n_removed bigint, n_test bigint, error string")


def cross_validate(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold stratified CV of weighted logistic regression for defaulted, preparation refit per fold."""
    df = cleaned_applications(spark, base).table
    folds, k = S.assign_folds(df, APPLICATION_KEY, "defaulted", salt="cv-folds")
    folds = materialize(folds)
    rows = []
    for f in range(k):
        tr = folds.filter(F.col("fold") != f).drop("fold")
        va = folds.filter(F.col("fold") == f).drop("fold")
        try:
            pair = prepare_pair(tr, va, "defaulted", APPLICATION_FEATURES, "classification", APPLICATION_KEY)
            fitted = mllib.logistic(pair)
            rows.append((f, pair.train.count(), pair.test.count(), class_scores(pair, fitted, pair.test)["f1_macro"]))
        except Exception:  # a failing fold keeps its row with a null score
            rows.append((f, tr.count(), va.count(), None))
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_valid bigint, f1_macro double")


# ---------------------------------------------------------------- saving and scoring

MODEL_NAME = "  Risk model v3! "


def backtest(df: DataFrame, target: str, positive: str, features: list[str], key: list[str], happened: str, known: str, fit=mllib.logistic) -> list[dict]:
    """Scores of a classifier refitted before each calendar quarter of ``happened`` and tried on that quarter.

    A row is learned from once ``happened`` and ``known`` both lie before the quarter. Quarters without rows
    on either side are left out, as are rows without a time; where either side holds one class only, the scores are null.
    """
    quarter = F.date_trunc("quarter", q(happened))
    starts = [r[0] for r in df.select(quarter.cast("date").alias("d")).filter("d IS NOT NULL").distinct().orderBy("d").collect()]
    out = []
    for start in starts:
        before = F.lit(start).cast("timestamp")
        train, test = df.filter((q(happened) < before) & (q(known) < before)), df.filter(quarter == before)
        (n_train, good_train), (n_test, good_test) = (
            d.agg(F.count(F.lit(1)), F.count_if(q(target) == F.lit(positive))).first() for d in (train, test))
        if not n_train or not n_test:
            continue
        row = {"quarter": start, "n_train": n_train, "n_test": n_test, "n_yes": good_test, "pr_auc": None, "balanced_accuracy": None}
        if 0 < good_train < n_train and 0 < good_test < n_test:
            split = prepare_pair(train, test, target, features, "classification", key)
            found = materialize(fit(split).predict(split.test).select(
                q(target).alias("actual"), split.decode(F.col("prediction")).alias("predicted"),
                (F.col("score") if split.classes[1] == positive else -F.col("score")).alias("score")))
            row["pr_auc"] = M.average_precision(found, "actual", "score", positive)
            row["balanced_accuracy"] = M.classification_scores(found)["balanced_accuracy"]
        out.append(row)
    return out


def backtest_default_risk(spark: SparkSession, base: str) -> DataFrame:
    """The logistic default model through time: each quarter's applications scored by what was known before it."""
    df = cleaned_applications(spark, base, columns=[*APPLICATION_FEATURES, "applied_at"]).table
    rows = backtest(df, "defaulted", "yes", APPLICATION_FEATURES, APPLICATION_KEY, "applied_at", "received_at")
    return _table(spark, rows, "quarter date, n_train bigint, n_test bigint, n_yes bigint, pr_auc double, balanced_accuracy double")


def _fit_forest(spark: SparkSession, base: str):
    split = default_split(spark, base)
    fitted = mllib.random_forest(split)
    return split, fitted


def save_model(spark: SparkSession, base: str, name: str = MODEL_NAME, models_dir: str | None = None,
               cross_validated: bool = True) -> DataFrame:
    """Fit the default-risk random forest and save the whole pipeline under a cleaned name.

    The saved metrics are those of a leaderboard row; ``cross_validated=False`` leaves out the mean over folds.
    """
    clean = MS.clean_model_name(name)
    if not clean:
        raise ValueError("model name is empty after cleaning; nothing was written")
    root = models_dir or work_path(spark, "models")
    split, fitted = _fit_forest(spark, base)
    test = class_scores(split, fitted, split.test)
    train = class_scores(split, fitted, materialize(split.finish(split.raw_train, False)))
    gap = train["f1_macro"] - test["f1_macro"]
    board = {"Accuracy": test["accuracy"], "F1 (macro)": test["f1_macro"], "Balanced Acc": test["balanced_accuracy"],
             "PR-AUC": test["pr_auc"], "Train score": train["f1_macro"], "Gap": gap,
             "Fit": fit_label("classification", train["f1_macro"], gap, 1.0 / len(split.classes))}
    if cross_validated and split.train.count() + split.test.count() <= CV_MAX_ROWS:
        board["CV mean"] = _mean_or_none(cross_val(fold_pairs(split), mllib.random_forest, "f1_macro"))
    metrics = {k: (v if isinstance(v, str) else repr(float(v))) for k, v in board.items() if v is not None}
    meta = {"model_name": clean, "algorithm": "Random Forest", "task": "classification",
            "features": list(split.features), "main_metric": "F1 (macro)", "metrics": metrics}
    MS.save_pipeline(spark, f"{root}/{clean}", split.prep, fitted.model, meta, split.classes)
    return spark.createDataFrame([(clean, meta["algorithm"], meta["task"], meta["features"], meta["main_metric"],
                                   metrics)],
                                 "model_name string, algorithm string, task string, features array<string>, "
                                 "main_metric string, metrics map<string,string>")


def score_with_saved(spark: SparkSession, path: str, rows: DataFrame, key: str) -> DataFrame:
    """Apply a saved classification pipeline: (key, predicted, p_yes)."""
    prep, model, coding, _ = MS.load_pipeline(spark, path)
    classes = coding["classes"]
    feats = prep.transform(rows, keep=[key], vector="features")
    scored = model.transform(feats)
    from pyspark.ml.functions import vector_to_array
    proba = vector_to_array(F.col("probability"))
    pos = classes.index("yes") if "yes" in classes else 1
    return scored.select(key, F.element_at(F.array(*[F.lit(c) for c in classes]),
                                           F.col("prediction").cast("int") + 1).alias("predicted"),
                         proba[pos].alias("p_yes"))


def saved_default_model(spark: SparkSession, base: str, models_dir: str) -> str:
    """The folder of the default-risk pipeline below ``models_dir``; it is fitted and saved first where it is missing."""
    path = f"{models_dir}/{MS.clean_model_name(MODEL_NAME)}"
    if not is_written(spark, f"{path}/meta/_SUCCESS"):  # the last file of a save
        save_model(spark, base, MODEL_NAME, models_dir, cross_validated=False)
    return path


def batch_score_new_applications(spark: SparkSession, base: str, models_dir: str | None = None,
                                 out_dir: str | None = None) -> DataFrame:
    """Score each new application once with the saved default-risk pipeline and write the scores to ``out_dir``."""
    path = saved_default_model(spark, base, models_dir or work_path(spark, "models"))
    out = out_dir or work_path(spark, "scored")
    new = read_table(spark, base, "new_applications").dropDuplicates()
    score_with_saved(spark, path, new, "application_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def model_catalog(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Saved models by name (latest save wins) with their main score; rejected records written aside."""
    out = out_dir or work_path(spark, "model_catalog")
    cat, rejected = MS.catalog(read_table(spark, base, "saved_models"))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return cat


def diagnose(latest: DataFrame, chance: DataFrame) -> DataFrame:
    """Over- and underfitting of saved models (``m``, ``meta_json``) from their own scores and each metric's chance level."""
    scores = F.from_json("meta_json", "metrics map<string, variant>")["metrics"]

    def number(name: Column) -> Column:
        value = F.try_element_at(scores, name)
        return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(value, "$", "double"))

    regression = F.col("task") == "regression"
    rows = latest.select("m.model_name", "m.algorithm", "m.task", F.col("m.main_metric").alias("metric"),
                         number(F.lit("Train score")).alias("train_score"), number(F.col("m.main_metric")).alias("test_score"))
    rows = rows.join(F.broadcast(chance), "metric", "left").withColumn("baseline", F.when(regression, 0.0).otherwise(F.col("baseline")))
    low = F.when(regression, LOW_R2).otherwise(F.col("baseline") + 0.05)
    known = F.col("train_score").isNotNull() & F.col("test_score").isNotNull() & F.col("baseline").isNotNull()
    fit = F.when(F.col("train_score") - F.col("test_score") > OVERFIT_GAP, "over").when(F.col("train_score") < low, "under").otherwise("ok")
    return rows.select("model_name", "algorithm", "task", "metric", "train_score", "test_score", "baseline", F.when(known, fit).alias("fit"))


def fit_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    """Whether each saved model is overfitted, underfitted or ok."""
    latest, _ = MS.latest_records(read_table(spark, base, "saved_models"))
    return diagnose(latest, metric_baseline(spark, base))


# ---------------------------------------------------------------- explanation

def linear_importance(spark: SparkSession, base: str) -> DataFrame:
    """Readings ranked by the mean size of their weights in a class-weighted linear grade classifier over all rows."""
    df = measurements_dedup(spark, base).filter(q("grade").isNotNull())
    split = prepare_pair(df, df.limit(0), "grade", READINGS, "classification", MEASUREMENT_KEY, "balanced")
    weights = np.abs(mllib.logistic(split, tol=1e-10).model.coefficientMatrix.toArray()).mean(axis=0)
    rows = sorted(zip(split.prep.names, weights.tolist()), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i) for i, (n, v) in enumerate(rows, 1)], "feature string, importance double, rank int")


def model_importance(spark: SparkSession, base: str) -> DataFrame:
    """Impurity importance of each prepared column of the default-risk forest."""
    split, fitted = _fit_forest(spark, base)
    imp = fitted.model.featureImportances.toArray()
    names = split.prep.names
    rows = sorted(zip(names, [float(v) for v in imp]), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def shuffled_rows(test: DataFrame, features: list[str], key: list[str], repeats: int) -> DataFrame:
    """Every row once per repeat (``__rep``), beside the features ``__other0``, ``__other1``... of a row drawn without replacement.

    A shuffle pairs each row's hash rank with another hash rank of the same
    rows (exact ranks from bucketed windows), so no row order or single task is needed.
    """
    out = None
    for r in range(repeats):
        rows, _ = S.rank_within(test, None, key, f"perm-recv-{r}")
        others, _ = S.rank_within(test.select(*[q(c) for c in dict.fromkeys([*key, *features])]), None, key, f"perm-donor-{r}")
        others = others.select(F.col("__rank").alias("__at"), *[q(c).alias(f"__other{i}") for i, c in enumerate(features)])
        pairs = (rows.join(others, rows["__rank"] == others["__at"])
                 .select(*[q(c) for c in test.columns], *[f"__other{i}" for i in range(len(features))], F.lit(r).alias("__rep")))
        out = pairs if out is None else out.unionByName(pairs)
    return out


def permutation_importance(spark: SparkSession, base: str, repeats: int = 5) -> DataFrame:
    """Macro F1 drop on the test rows when one original feature is shuffled (5 shuffles each).

    All features share the shuffles, so rows are ranked and joined once per repeat; all repeats of a feature are scored in one pass.
    """
    split, fitted = _fit_forest(spark, base)
    base_f1 = class_scores(split, fitted, split.test)["f1_macro"]
    shuffled = materialize(shuffled_rows(materialize(split.raw_test), split.features, split.key_cols, repeats))
    label = F.element_at(F.create_map(*[x for i, c in enumerate(split.classes) for x in (F.lit(c), F.lit(float(i)))]), q(split.target))
    rows = []
    for i, feat in enumerate(split.features):
        m = split.prep.transform(shuffled.withColumn(feat, F.col(f"__other{i}")), keep=[split.target, "__rep"], vector="features")
        pred = fitted.model.transform(m.withColumn("label", label)).groupBy("__rep", "label", "prediction").count().collect()
        drops = []
        for r in range(repeats):
            counts = {(x["label"], x["prediction"]): x["count"] for x in pred if x["__rep"] == r}
            drops.append(base_f1 - M.scores_from_counts(counts)["f1_macro"])
        rows.append((feat, float(np.mean(drops)), float(np.std(drops))))
    rows.sort(key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, m, s, i + 1) for i, (f, m, s) in enumerate(rows)],
                                 "feature string, mean_drop double, sd_drop double, rank int")


def tree_shapley_importance(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute exact tree Shapley value of each prepared column of the default-risk forest.

    Values explain the forest's probability of yes on every test row; the
    forest's node table (bounded by trees x nodes) is read back from its
    saved files and broadcast.
    """
    from tabwright.models.shapley import forest_leaves, shapley_values
    split, fitted = _fit_forest(spark, base)
    names = split.prep.names
    table = forest_leaves(spark, fitted.model, work_path(spark, "forest"), split.classes.index("yes"), len(names))
    shap = shapley_values(split.test, "features", table, split.key_cols)
    means = (shap.select(F.posexplode("shap").alias("i", "v")).groupBy("i")
             .agg(F.avg(F.abs("v")).alias("m")).collect())
    rows = sorted(((names[r["i"]], float(r["m"])) for r in means), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(n, m, i + 1) for i, (n, m) in enumerate(rows)],
                                 "feature string, mean_abs_shapley double, rank int")
