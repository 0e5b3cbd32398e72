"""Counts of the compiled transducer against the sentencepiece library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from sentencepiece import SentencePieceProcessor

from tabwright.llm import text_arrays as ta, token_counts as tc

PARTS = st.sampled_from(["the", " the", " ", "  ", "\n", "    ", "ing", "é", "é", "▁", "Ａ", "<s>", "<0x0A>", "漢", "1",
                         "2024", "...", "=====", "ationally", "\x00", "\U0001F600", "z", "Z"])


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def pair(model):
    return SentencePieceProcessor(model_proto=model), tc.CountTransducer(model)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.lists(PARTS, max_size=14).map("".join), st.text(st.characters(exclude_categories=["Cs"]), max_size=20)), max_size=5))
def test_same_counts_as_the_library(pair, texts):
    library, transducer = pair
    shown = pa.array([t.replace(tc.BLANK, " ") for t in texts], pa.string())
    got = [n for b in ta.blocks(shown) for n in transducer.count(b.data, b.bounds).tolist()]
    assert got == [len(library.encode(t)) for t in texts]


def test_table_with_odd_rows(spark, small, model, pair):
    odd = [(-1, None), (-2, ""), (None, "a b"), (3, "tic tac"), (3, "tic tac"), (4, "zebra" * 20_000), (5, " " * 3000)]
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    expected = sorted((str(r["doc_id"]), len((r["text"] or "").encode()), len(pair[0].encode(r["text"] or "")))
                      for r in docs.collect())
    got = tc.count_tokens(docs, model)
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in got.collect()) == expected
    assert tc.count_tokens(docs.limit(0), model).count() == 0
