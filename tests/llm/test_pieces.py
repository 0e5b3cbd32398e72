"""Piecewise encoding gives the ids that the tokenizers library gives for whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tabwright.llm import pieces, text_arrays as ta

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PARTS = st.sampled_from(["the", " the", "Theory", " ", "  ", "\n", "\t ", "don't", "'s", "é", " ", " ", "ß",
                         "123", "4", "!?", ".", "\x1c", "́", "漢字", "<|endoftext|>", "<|", "İ", "Σ", "_", "\x85", "²", "ª"])


@pytest.fixture(scope="module", params=FILES)
def pair(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param)) as f:
        config = f.read()
    return Tokenizer.from_str(config), pieces.PieceEncoder(config)


def encode(encoder, texts):
    out = []
    for b in ta.blocks(pa.array(texts, pa.string())):
        ids, bounds = encoder.encode(b.data, b.bounds)
        out += [ids[i:j].tolist() for i, j in zip(bounds, bounds[1:])]
    return out


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.lists(PARTS, max_size=12).map("".join), st.text(max_size=20)), max_size=5))
def test_same_ids_as_the_library(pair, texts):
    library, encoder = pair
    texts = [t for t in texts if t.isprintable() or not any(0xD800 <= ord(c) < 0xE000 for c in t)]
    assert encode(encoder, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_whole_table_and_forgetting(pair, small):
    import pyarrow.parquet as pq

    library, encoder = pair
    texts = pq.read_table(f"{small}/documents.parquet", columns=["text"]).column("text").to_pylist()
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert encode(encoder, texts) == expected
    encoder.known.limit = 60_000
    encoder.known.clear()
    assert encode(encoder, texts * 2) == expected * 2
    encoder.known.limit = pieces.REMEMBERED


def test_ragged():
    assert pieces.ragged(np.array([5, 0, 9]), np.array([2, 0, 3])).tolist() == [5, 6, 9, 10, 11]
