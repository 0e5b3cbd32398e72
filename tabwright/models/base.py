"""Supervised data preparation shared by every learner, and the learner interface.

A learner has ``fit(train) -> fitted`` and the fitted model has
``predict(df)``, which adds ``prediction`` (class index or value) and, for
classifiers, ``score`` (probability of the positive class, else a signed
margin) and ``proba`` (array of class probabilities when available).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import category_text, q
from tabwright.operators import prep as PR
from tabwright.operators import sampling as S
from tabwright.operators.profile import IMBALANCE_SHARE
from tabwright.session import materialize, ship_package

FEW_TASKS = 16  # up to so many tasks send their sums straight to the driver


@dataclass
class SupervisedSplit:
    train: DataFrame
    test: DataFrame
    prep: PR.PreparedModel
    task: str
    classes: list[str] | None
    class_weights: dict[str, float] | None
    key_cols: list[str]
    target: str
    features: list[str]
    train_counts: dict[str, int] | None

    @property
    def n_features(self) -> int:
        return len(self.prep.names)

    @property
    def positive(self) -> str | None:
        """The training minority class (binary tasks only)."""
        if not self.classes or len(self.classes) != 2:
            return None
        return min(self.train_counts.items(), key=lambda t: (t[1], t[0]))[0]

    def decode(self, idx: Column) -> Column:
        """Class index back to class text."""
        return F.element_at(F.array(*[F.lit(c) for c in self.classes]), idx.cast("int") + 1)


def _label_expr(df: DataFrame, target: str, task: str, classes: list[str] | None) -> Column:
    if task == "regression":
        return q(target).cast("double")
    m = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    return F.element_at(m, category_text(q(target), df.schema[target].dataType))


def supervised_split(df: DataFrame, target: str, features: list[str], task: str, key_cols: list[str],
                     test_frac: float = 0.2, class_weight: str = "auto", salt: str = "split",
                     config: list[PR.ColumnPrep] | None = None, scale_encoded: bool = False) -> SupervisedSplit:
    """Split, then learn preparation (and class weights) on the training rows only.

    The split is stratified for classification; both prepared sides are
    written once to the checkpoint folder, since every learner reads them.
    """
    ship_package(df.sparkSession)
    strat = target if task == "classification" else None
    split = materialize(S.train_test_split(df, key_cols, strat, test_frac, salt))
    train = split.filter(F.col("part") == "train").drop("part")
    test = split.filter(F.col("part") == "test").drop("part")
    return prepare_pair(train, test, target, features, task, key_cols, class_weight, config, scale_encoded)


def prepare_pair(train: DataFrame, test: DataFrame, target: str, features: list[str], task: str,
                 key_cols: list[str], class_weight: str = "auto",
                 config: list[PR.ColumnPrep] | None = None, scale_encoded: bool = False) -> SupervisedSplit:
    """Learn preparation and class weights on ``train``; prepare both sides.

    ``scale_encoded`` standardises target-encoded columns too, for learners that measure distances.
    """
    classes, counts, weights = None, None, None
    if task == "classification":
        rows = (train.groupBy(category_text(q(target), train.schema[target].dataType).alias("c")).count().collect())
        counts = {r["c"]: int(r["count"]) for r in rows if r["c"] is not None}
        classes = sorted(counts)
        n = sum(counts.values())
        imbalanced = len(counts) >= 2 and min(counts.values()) / n < IMBALANCE_SHARE
        if class_weight == "balanced" or (class_weight == "auto" and imbalanced):
            weights = S.balanced_weights(sorted(counts.items()))
    cfg = config if config is not None else PR.auto_config(train, features, supervised=True)
    if scale_encoded:
        cfg = [replace(p, scale="Standard") if p.encode == "target" else p for p in cfg]
    kind = "continuous" if task == "regression" else ("binary" if len(classes) == 2 else "multiclass")
    prep = PR.fit_prep(train, cfg, target, kind, classes, key_cols)
    keep = key_cols + [target]

    def finish(part: DataFrame, oof: bool) -> DataFrame:
        m = prep.transform(part, keep=keep, oof=oof, vector="features", array=None)
        m = m.withColumn("label", _label_expr(part, target, task, classes))
        if weights:
            wm = F.create_map(*[x for c, w in weights.items() for x in (F.lit(c), F.lit(float(w)))])
            m = m.withColumn("weight", F.element_at(wm, category_text(q(target), part.schema[target].dataType)))
        else:
            m = m.withColumn("weight", F.lit(1.0))
        return m

    out = SupervisedSplit(materialize(finish(train, True)), materialize(finish(test, False)), prep, task,
                          classes, weights, key_cols, target, features, counts)
    out.raw_train, out.raw_test, out.finish = train, test, finish
    return out


def add_up(parts: RDD, add=np.add):
    """``parts`` added up: task by task, then all at once where tasks are few, else in a tree so that the driver gets few sums."""
    return parts.treeReduce(add, depth=1 if parts.getNumPartitions() <= FEW_TASKS else 2)


def with_array(df: DataFrame, vec: str = "features", out: str = "x") -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return df.withColumn(out, vector_to_array(F.col(vec)))
