"""The pipeline's stages over a small table: columns, order of decisions and the final ids."""

import numpy as np
import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_pass_on_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names, seen = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == names
        docs = docs.checkpoint()
        seen.append(docs.count())
    good, exact, near, mixed = seen[1:]
    assert seen[0] > good > exact >= near > 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    bad = docs.join(labels.where("quality = 0"), "doc_id", "left_semi").select("doc_id").distinct().count()
    assert bad <= 3
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == mixed and last.where("not exact or octet_length(ids) != 4 * n_tokens").isEmpty()


def test_empty_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
