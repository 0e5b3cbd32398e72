"""Text statistics against a word-by-word count, and the learned verdict on rows it never saw."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tabwright.llm import quality_rules as qr, text_arrays as ta

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NEUTRAL = qr.QualityModel(np.zeros(ta.PROFILE_SIZE, np.float32), 5.0)


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside), failed)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab é\n\t#漢", max_size=90)), min_size=1, max_size=6))
def test_statistics_equal_a_plain_count(texts):
    got = qr.text_report(pa.array(texts, pa.string()), NEUTRAL)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert list(zip(*(got[n].tolist() for n in names))) == [counted(t) for t in texts]


def test_blocks_do_not_change_results():
    texts = [f"line {i % 3}\n" * (i % 7) + "é" * i for i in range(50)]
    whole = list(ta.blocks(pa.array(texts)))
    small = list(ta.blocks(pa.array(texts), 30))
    assert len(whole) == 1 and len(small) > 5
    assert b"".join(b.data.tobytes() for b in small) == whole[0].data.tobytes()
    assert [b.first for b in small] == np.cumsum([0] + [len(b.bounds) - 1 for b in small])[:-1].tolist()


def test_good_rows_stay_and_junk_goes(spark, small):
    """Trained on half of the labelled rows, right on nearly all others."""
    docs = spark.read.parquet(f"{small}/../sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{small}/../sf0.01/labels.parquet")
    model = qr.fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    rows = qr.judge(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert len(rows) > 100
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in rows]) > 0.95
    assert np.mean([r["kept"] for r in rows if r["quality"] == 1]) > 0.97


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, None, 5), (2, "", 5), (None, "a b", 5), (4, long, 5), (4, long, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = {(r["doc_id"], r["n_words"], r["base_failed"], r["kept"]) for r in qr.judge(docs, NEUTRAL).collect()}
    assert got == {(1, 0, True, False), (2, 0, True, False), (None, 2, True, False), (4, 50_000, False, True)}
    stay = qr.keep_good(docs, NEUTRAL)
    assert stay.columns == docs.columns and [r["kept"] for r in stay.collect()] == [5, 5]
    assert qr.judge(docs.limit(0), NEUTRAL).count() == 0


def test_labels_that_cannot_train(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    good = docs.select("doc_id", F.lit(1).alias("quality"))
    profile = np.zeros((1, ta.PROFILE_SIZE), np.float32)
    assert qr.fit_quality_model(docs, none).probability(profile)[0] > 0.99
    assert qr.fit_quality_model(docs, good).probability(profile)[0] > 0.99
    assert qr.fit_quality_model(docs, good.withColumn("quality", F.lit(0))).probability(profile)[0] < 0.01
