"""Held-out accuracy of the classifier, its estimate of the prior, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm import pu_quality as pu


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_prior(share):
    rng = np.random.default_rng(3)
    mixed = np.where(rng.random(3000) < share, rng.normal(3, 1, 3000), rng.normal(-2, 1, 3000))
    assert pu.estimate_prior(rng.normal(3, 1, 1500), mixed) == pytest.approx(share, abs=0.06)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    seen = labels.where("doc_id % 3 != 1")
    model = pu.fit_classifier(docs, seen.where("quality = 1"), seen.select("doc_id"))
    rows = pu.score_documents(docs, model).join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    y, score = np.array([r["quality"] for r in rows]), np.array([r["score"] for r in rows])
    good, bad = (score[y == v] >= 0.5 for v in (1, 0))
    assert good.mean() > 0.97 and bad.mean() < 0.25


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (None, "a", 1.0), (3, "a b", 1.0), (3, "a b", 1.0)],
                                 "doc_id long, text string, score double")
    model = pu.fit_classifier(docs, docs, docs.limit(0))
    assert [r["score"] for r in pu.score_documents(docs, model).collect()] == [0.5] * 5
    assert pu.score_documents(docs.where(F.lit(False)), model).count() == 0


def test_repeated_keys_stay_within_the_limit(spark):
    """Twelve keys of each kind, every one on a hundred rows, are still twelve rows to learn from."""
    rows = [(i, f"{'fine words here' if i < 12 else 'bad %%% junk'} {i} {k}") for i in range(24) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keys = docs.select("doc_id").distinct()
    held = pu.read_profiles(docs, keys.where("doc_id < 12"), keys.where("doc_id >= 12"), 12, 12)
    assert len(held) == 24
