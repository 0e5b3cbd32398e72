"""Classes and link counts against a comparison of all pairs."""

import collections
import itertools
import random
import re

import pytest

from tabwright.llm import ngram_join as nj


def grams(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def all_pairs(rows, similarity):
    sets = collections.defaultdict(list)
    for key, text in rows:
        sets[grams(text)].append(key)
    root = {s: s for s in sets}

    def find(s):
        while root[s] != s:
            s = root[s]
        return s

    links = collections.Counter()
    for a, b in itertools.combinations([s for s in sets if s], 2):
        if len(a & b) >= similarity * len(a | b):
            links[a] += 1
            links[b] += 1
            root[find(a)] = find(b)
    smallest = {}
    for s, keys in sets.items():
        smallest[find(s)] = min([smallest.get(find(s), min(keys)), *keys])
    return {key: (smallest[find(grams(t))], min(sets[grams(t)]), links[grams(t)]) if grams(t) else (key, key, 0)
            for key, t in rows}


@pytest.mark.parametrize("block_docs", [10, 512])
def test_equal_to_comparing_all_pairs(spark, block_docs):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = []
    for size, copies in ((300, 60), (40, 30), (120, 10), (6, 4)):  # groups of copies with a few words changed each
        base = [word() for _ in range(size)]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    texts += [None, "", " \n", "a b c", "a  b\nc", "a b c d", "one two", "x " * 5000]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["class_id"], r["same_id"], r["n_links"])
           for r in nj.join_similar(docs, block_docs=block_docs).collect()}
    assert got == all_pairs(rows, 0.8)
    assert sorted(r["doc_id"] for r in nj.keep_one(docs).collect()) == sorted(k for k, v in got.items() if v[0] == k)


def test_repeated_and_missing_keys(spark):
    text = " ".join(f"w{i}" for i in range(60))
    near = text + " end"
    rows = [(1, text, 9), (1, text, 9), (1, near, 9), (None, near, 9), (None, "something else", 9), (2, "alone here", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_links int")
    got = collections.Counter(tuple(r) for r in nj.join_similar(docs).collect())
    assert got == {(1, 1, 1, 1): 3, (None, 1, 1, 1): 1, (None, None, None, 0): 1, (2, 2, 2, 0): 1}
    assert nj.join_similar(docs.limit(0)).count() == 0


def test_bands_reach_their_recall():
    bands, rows = nj.choose_bands(0.8, 0.999)
    assert bands * rows <= nj.MAX_HASHES and 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and rows >= 5
