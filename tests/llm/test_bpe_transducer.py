"""The compiled lexicon against a dictionary, and whole texts against the tokenizers library."""

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tabwright.llm import bpe_transducer as bt


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text("abc", min_size=1, max_size=6).map(str.encode), st.lists(st.integers(0, 9), min_size=1), max_size=40),
       st.lists(st.text("abcd", max_size=7).map(str.encode), max_size=30))
def test_lexicon_knows_its_words_and_no_others(tmp_path_factory, words, asked):
    path = tmp_path_factory.mktemp("lexicon") / "words.bin"
    bt.save_lexicon(bt.compile_lexicon(words), str(path))
    lexicon = bt.Lexicon(str(path))
    asked = asked + list(words)
    data = np.frombuffer(b"".join(asked), np.uint8)
    end = np.cumsum([len(w) for w in asked]).astype(np.int64)
    at, found = lexicon.find(data, end - [len(w) for w in asked], end)
    assert found.tolist() == [w in words for w in asked]
    for word, i in zip(asked, at):
        if word in words:
            assert lexicon.pool[lexicon.start[i]:lexicon.start[i] + lexicon.length[i]].tolist() == words[word]


def test_ends_are_shared():
    table = bt.compile_lexicon({w: [1] for w in (b"nation", b"station", b"ration")})
    assert len(table["final"]) == 8  # start, s, t or n or r joined, then "ation"


@pytest.fixture(scope="module")
def config():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()


def test_round_trip_of_a_table(spark, small, config):
    odd = [(-1, None), (-2, ""), (None, "a b"), (3, "x <|endoftext|>  y "), (3, "x <|endoftext|>  y "), (4, "z" * 70_000)]
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    library = Tokenizer.from_str(config)
    expected = sorted((str(r["doc_id"]), library.encode(r["text"] or "").ids, r["text"] or "") for r in docs.collect())
    rows = bt.encode_and_decode(docs, config, lexicon_words=500).collect()
    assert sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in rows) == expected
    assert bt.encode_and_decode(docs.limit(0), config).count() == 0


def test_frequent_words_fit_the_limit(spark):
    text = " ".join(w for w, n in (("the", 50), ("of", 20), ("cat", 3), ("dog", 3), ("once", 1)) for _ in range(n))
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    assert sorted(bt.frequent_words(docs)) == [" cat", " dog", " of", " the"]
    assert sorted(bt.frequent_words(docs, limit=3)) == [" of", " the"]
    assert bt.frequent_words(docs, limit=0) == []


def test_long_words_stay_out_of_the_lexicon(spark):
    docs = spark.createDataFrame([("x" * 1000 + " the the",)] * 3, "text string")
    assert bt.frequent_words(docs) == [" the"]
