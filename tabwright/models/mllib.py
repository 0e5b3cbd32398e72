"""Learners backed by Spark MLlib estimators.

Penalties are translated so that each objective matches the usual
single-machine form (sum of losses plus penalty) rather than MLlib's mean
loss; all penalised models run without MLlib's internal standardisation
because the preparation step already scales the features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import classification as MC
from pyspark.ml import regression as MR
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.models.base import SupervisedSplit

SEED = 42


@dataclass
class MLlibFitted:
    model: object
    binary: bool
    has_proba: bool
    task: str

    def predict(self, df: DataFrame) -> DataFrame:
        cols = df.columns
        out = self.model.transform(df)
        if self.task == "regression":
            return out.select(*cols, F.col("prediction").cast("double").alias("prediction"))
        raw = vector_to_array(F.col("rawPrediction"))
        if self.has_proba:
            proba = vector_to_array(F.col("probability"))
            score = proba[1] if self.binary else F.lit(None).cast("double")
        else:
            proba = F.lit(None).cast("array<double>")
            score = (raw[1] - raw[0]) if self.binary else F.lit(None).cast("double")
        return out.select(*cols, F.col("prediction").cast("double").alias("prediction"),
                          score.alias("score"), proba.alias("proba"))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)


def _weight_sum(split: SupervisedSplit) -> float:
    return float(split.train.agg(F.sum("weight")).first()[0])


def _fit(split: SupervisedSplit, est, weighted: bool, has_proba: bool, ovr: bool = False) -> MLlibFitted:
    binary = split.task == "classification" and len(split.classes) == 2
    if weighted and split.class_weights and hasattr(est, "setWeightCol"):
        est = est.setWeightCol("weight")
    if ovr and not binary:
        est = MC.OneVsRest(classifier=est, featuresCol="features", labelCol="label", weightCol="weight")
        has_proba = False
    model = est.fit(split.train)
    return MLlibFitted(model, binary, has_proba, split.task)


# ---------------------------------------------------------------- classifiers

def logistic(split: SupervisedSplit, C: float = 1.0, tol: float = 1e-6) -> MLlibFitted:
    """L2 logistic regression; regParam = 1 / (C * total weight) matches C * sum(loss) + |w|^2 / 2."""
    est = MC.LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (C * _weight_sum(split)),
                                elasticNetParam=0.0, standardization=False, maxIter=2000, tol=tol,
                                family="multinomial")
    return _fit(split, est, True, True)


def linear_svm(split: SupervisedSplit, C: float = 1.0) -> MLlibFitted:
    """Hinge loss with an L2 penalty; one classifier per class where there are more than two."""
    est = MC.LinearSVC(featuresCol="features", labelCol="label", regParam=1.0 / (C * _weight_sum(split)), standardization=False,
                       maxIter=200)
    return _fit(split, est, True, False, ovr=True)


def decision_tree(split: SupervisedSplit, max_depth: int = 5) -> MLlibFitted:
    est = MC.DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                    impurity="gini", maxBins=64, seed=SEED)
    return _fit(split, est, True, True)


def random_forest(split: SupervisedSplit, n_estimators: int = 100, max_depth: int = 10) -> MLlibFitted:
    est = MC.RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=n_estimators,
                                    maxDepth=max_depth, featureSubsetStrategy="sqrt", impurity="gini",
                                    bootstrap=True, maxBins=64, seed=SEED, maxMemoryInMB=1024,
                                    cacheNodeIds=True)
    return _fit(split, est, True, True)


def naive_bayes(split: SupervisedSplit) -> MLlibFitted:
    """Gaussian naive Bayes (variances smoothed by 1e-9 times the largest)."""
    est = MC.NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian")
    return _fit(split, est, False, True)


# ---------------------------------------------------------------- regressors

def _target_sd(split: SupervisedSplit) -> float:
    return float(split.train.agg(F.stddev_pop("label")).first()[0] or 1.0)


def linear(split: SupervisedSplit) -> MLlibFitted:
    est = MR.LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, standardization=False,
                              solver="auto")
    return _fit(split, est, False, False)


def ridge(split: SupervisedSplit, alpha: float = 1.0) -> MLlibFitted:
    """SSE + alpha * |w|^2; MLlib scales its L2 term by the label sd, hence alpha * sd / n."""
    n = split.train.count()
    est = MR.LinearRegression(featuresCol="features", labelCol="label", regParam=alpha * _target_sd(split) / n,
                              elasticNetParam=0.0, standardization=False)
    return _fit(split, est, False, False)


def lasso(split: SupervisedSplit, alpha: float = 0.1) -> MLlibFitted:
    est = MR.LinearRegression(featuresCol="features", labelCol="label", regParam=alpha, elasticNetParam=1.0,
                              standardization=False, maxIter=5000)
    return _fit(split, est, False, False)


def elastic_net(split: SupervisedSplit, alpha: float = 0.1, l1_ratio: float = 0.5) -> MLlibFitted:
    a, b = alpha * l1_ratio, alpha * (1 - l1_ratio) * _target_sd(split)
    est = MR.LinearRegression(featuresCol="features", labelCol="label", regParam=a + b,
                              elasticNetParam=a / (a + b) if a + b else 0.0, standardization=False, maxIter=5000)
    return _fit(split, est, False, False)


def decision_tree_reg(split: SupervisedSplit, max_depth: int = 5) -> MLlibFitted:
    est = MR.DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=max_depth, maxBins=64,
                                   seed=SEED)
    return _fit(split, est, False, False)


def random_forest_reg(split: SupervisedSplit, n_estimators: int = 100, max_depth: int = 10) -> MLlibFitted:
    est = MR.RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=n_estimators,
                                   maxDepth=max_depth, featureSubsetStrategy="all", bootstrap=True, maxBins=64,
                                   seed=SEED, maxMemoryInMB=1024, cacheNodeIds=True)
    return _fit(split, est, False, False)
