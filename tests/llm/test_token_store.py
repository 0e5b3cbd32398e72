"""Stored ids come back by key exactly as they were encoded."""

import os
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabwright.llm import token_store as ts


@pytest.fixture(scope="module")
def config():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


@pytest.mark.parametrize("n", [0, 1, 2, 65, 5000])
def test_perfect_hash(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
    table = ts.build_perfect_hash(keys)
    assert sorted(ts.perfect_hash(table, keys)) == list(range(n))
    assert (ts.perfect_hash(table, keys + np.uint64(1)) < max(n, 1)).all()


def test_keys_with_equal_hashes():
    keys, marks = np.array([5, 5, 9, 5], np.uint64), np.array([1, 2, 1, 3])
    table = ts.index_keys(keys)
    slot = table.pop("slot")
    assert sorted(slot) == [0, 1, 2, 3]
    table["mark"] = np.empty(4, np.uint32)
    table["mark"][slot] = marks
    assert ts.find_slots(table, keys, marks).tolist() == slot.tolist()
    assert ts.find_slots(table, np.array([5, 9, 7], np.uint64), np.array([4, 2, 1])).tolist() == [-1, -1, -1]


def test_round_trip_by_key(spark, small, config):
    docs = spark.read.parquet(f"{small}/../sf0.01/documents.parquet").select("doc_id", "text", "source")
    odd = [(-1, None, "x"), (None, "no key", "x"), (7, "again", "x"), (7, "again", "x"), (7, "zz", None), (-2, "", "")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    store = ts.write_store(docs, config, tempfile.mkdtemp(prefix="store-") + "/s", end_id=2, shard_ids=20_000, bucket_keys=50)
    entries = spark.read.parquet(f"{store.folder}/entries")
    rows = ts.read_documents(store, entries.select("key", "copy")).collect()
    library = Tokenizer.from_str(config)
    expected = sorted(((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in docs.collect()))
    rows.sort(key=lambda r: r["start"])
    start = 0
    for row, (known, key, text) in zip(rows, expected, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert (row["key"], row["start"]) == (key if known else None, start)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert store.buckets > 1 and entries.select("name").distinct().count() > 1
    absent = spark.createDataFrame([(-5, 0), (7, 9)], "key long, copy int")
    assert ts.read_documents(store, absent).count() == 0


def test_empty_table(spark, config):
    docs = spark.createDataFrame([], "doc_id long, text string")
    store = ts.write_store(docs, config, tempfile.mkdtemp(prefix="store-") + "/s", end_id=2)
    assert ts.read_documents(store, spark.createDataFrame([(1, 0)], "key long, copy int")).count() == 0
