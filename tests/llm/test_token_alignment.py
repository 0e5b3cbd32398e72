"""Alignments against the plain definition, with the tokenizers' own libraries."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabwright.llm import text_arrays as ta, token_alignment as al
from tabwright.llm.pieces import byte_letters


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(1, 60)), st.lists(st.integers(1, 60))), min_size=1, max_size=6), st.integers(4, 30))
def test_common_ends(texts, lane):
    ends, first, total = ([], []), ([], []), 0
    for sides in texts:
        size = max([1, *sides[0], *sides[1]])
        for side in (0, 1):
            first[side].append(len(ends[side]))
            ends[side].extend(total + x for x in sorted({*sides[side], size}))
        total += size
    a, b = map(np.array, ends)
    found = al.find_common_ends(a, b, *al.lanes(a, b, *map(np.array, first), lane))
    common = set(a.tolist()) & set(b.tolist())
    assert [x in common for x in a.tolist()] == found[0].tolist()
    assert [x in common for x in b.tolist()] == found[1].tolist()


@pytest.fixture(scope="module")
def vocabularies():
    held = [open(os.path.join(os.environ["TOKENIZER_DIR"], n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return held[0].decode(), held[1]


def plain_groups(text: str, tokenizer: Tokenizer, model: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    back = {c: bytes([b]) for b, c in byte_letters().items()}
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    bytes_a = [b"".join(back[c] for c in tokenizer.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
    if b"".join(bytes_b) != (" " + text).encode():
        return []
    groups, i, j, end_a, end_b, last_i, last_j = [], 0, 0, 0, 0, 0, 0
    while i < len(a):
        if end_a <= end_b:
            end_a, i = end_a + len(bytes_a[i]), i + 1
        while end_b < end_a:
            end_b, j = end_b + len(bytes_b[j]), j + 1
        if end_a == end_b:
            groups.append((a[last_i:i], b[last_j:j]))
            last_i, last_j = i, j
    return groups


@pytest.mark.parametrize("kept", [0, 300, 10_000_000])
def test_table(spark, small, vocabularies, kept, tmp_path):
    tokenizer, model = Tokenizer.from_str(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1])
    tokenizer.encode_special_tokens = True
    # made-up texts: nulls, white space of all kinds, special strings, the model's own sign for a space, repeated rows
    odd = [None, "", " ", "  ", "a ", " a\n\n b  c \t", "x<|endoftext|> <s>y</s>", "a▁b", "日本語 text 🙂🙂 é́ ﬁ ", "a b　c", "same", "same",
           "1234567 it's  HTTP://x.y/z?q=1", "z" * 3000]
    texts = [r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").select("text").limit(60).collect()] + odd
    docs = spark.createDataFrame([(i % 70, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row long")
    al.align_tokens(docs, *vocabularies).write.parquet(f"{tmp_path}/aligned")
    aligned = spark.read.parquet(f"{tmp_path}/aligned")
    al.count_pairs(aligned).write.parquet(f"{tmp_path}/pairs")
    rows = al.rate_links(aligned, spark.read.parquet(f"{tmp_path}/pairs"), kept=kept).collect()

    groups = [plain_groups(t or "", tokenizer, model) for t in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    count = Counter(p for found in links for p in found)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    expected = []
    for i, (g, found) in enumerate(zip(groups, links)):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        expected.append((i % 70, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), found.total(),
                         sum(n for p, n in found.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in found.items()),
                         sha256(text.encode()).hexdigest() if g else ""))
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(tuple(r[c] for c in columns) for r in rows) == sorted(expected)
    assert al.rate_links(aligned.limit(0), spark.read.parquet(f"{tmp_path}/pairs").limit(0)).count() == 0


def test_long_text_is_encoded_in_stretches(vocabularies, monkeypatch):
    text = " ".join(f"word{i} it's 日本 x" for i in range(900)).encode()
    data, bounds = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    aligner = al.Aligner(*vocabularies)
    whole = aligner.align(data, bounds)
    monkeypatch.setattr(ta, "BLOCK_BYTES", 500)
    monkeypatch.setattr(ta.stretches, "__defaults__", (500,))
    assert len(ta.stretches(data)) > 20
    for x, y in zip(whole, aligner.align(data, bounds), strict=True):
        assert x.tolist() == y.tolist()
