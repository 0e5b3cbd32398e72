"""Targets, schedule and taken words of the mix."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from tabwright.llm import source_mix as sm


def shared_out(sizes, weights=(1, 2, 3), repeats=3):
    """Share all words by weight, again and again, until no target is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(repeats * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: repeats * sizes[s] if s in capped else left * weight[s] / free for s in names}
        over = {s for s in names if target[s] > repeats * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("block_words", [7, 4096])
def test_every_source_gives_its_target(spark, small, block_words):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "source")
    odd = [(-1, None, "src1"), (-2, " ", None), (-3, "one two", None), (-3, "one two", None), (None, "a b c", "zz"),
           (-4, "w " * 30_000, "src0"), (-5, None, "no words")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    laid = sm.lay_out(docs)
    rows = sm.taken_words(laid, block_words=block_words).collect()
    assert len(rows) == docs.count()
    source = {r["doc_id"]: r for r in docs.collect()}
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken = collections.Counter(), collections.Counter()
    for r in docs.collect():
        sizes[r["source"]] += words(r["text"])
    expected = shared_out(sizes)
    for r in rows:
        name = source[r["key"]]["source"]
        assert r["size"] == words(source[r["key"]]["text"]) and r["taken"] <= 3 * r["size"]
        assert r["source_size"] == sizes[name] and r["target"] == pytest.approx(expected[name])
        taken[name] += r["taken"]
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    again = sm.taken_words(sm.lay_out(docs.repartition(7)), block_words=block_words).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_any_stretch_of_the_schedule_is_mixed(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 50).alias("text"),
                                    F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    slots = sm.schedule(sm.lay_out(docs), block_words=100).orderBy("slot").collect()
    assert len({r["slot"] for r in slots}) == len(slots)
    for i in range(0, 1200, 120):
        seen = collections.Counter(r["s"] for r in slots[i:i + 120])
        assert abs(seen[1] - 20) <= 3 and abs(seen[2] - 40) <= 3 and abs(seen[3] - 60) <= 3


def test_documents_repeat_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x", 5), (2, "e", "y", 6), (3, None, "y", 7)],
                                 "doc_id long, text string, source string, size int")
    got = sm.mixed_documents(docs)
    assert got.columns == docs.columns
    assert collections.Counter(r["doc_id"] for r in got.collect())[2] == 3
    assert sm.mixed_documents(docs.limit(0)).count() == 0
    assert sm.mixed_documents(docs.where("doc_id = 3")).count() == 0


def test_a_source_of_one_document_stays_in_the_mix(spark):
    docs = spark.createDataFrame([(1, "w " * 1100, "a"), (2, "w " * 1000, "b"), (3, "w " * 1000, "c")],
                                 "doc_id long, text string, source string")
    assert collections.Counter(r["doc_id"] for r in sm.mixed_documents(docs).collect()) == {1: 1, 2: 1, 3: 2}
