"""BPE encoding with a compiled lexicon of the corpus's frequent words, and decoding.

Spark counts the words of all texts. The most frequent ones and their ids are
compiled into a minimal acyclic automaton: words share their prefixes and
suffixes, and the words passed by on the way through it number each word,
which leads to its ids. Tasks map the compiled file into memory, so the workers of a machine share
one copy. Words that it lacks are merged exactly by the tokenizers library.

Null texts count as empty: no ids and an empty text. Repeated rows are encoded
alike, each on its own. Columns other than key and text are not returned.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tabwright.llm import text_arrays as ta
from tabwright.llm.pieces import PieceEncoder, _LETTERS, ragged
from tabwright.session import materialize, ship_package

#: Words in the lexicon, at most; it bounds the compiled file to a few MB.
LEXICON_WORDS = 65_536
#: Words with more characters stay out of it.
LONGEST_WORD = 64
MAGIC = np.dtype("<i8")
_PARTS = ("edges", "target", "passed", "final", "start", "length", "pool")


def frequent_words(docs: DataFrame, *, text: str = "text", limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, ``limit`` at most, each with the space before it where it has one.

    How many words there are of each order of frequency tells from which frequency on they
    fit the limit, so only the chosen words leave the executors.
    """
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(r" ?\p{L}+"), F.lit(0))).alias("w"))
    counted = words.where(F.length("w") <= LONGEST_WORD).groupBy("w").agg(F.count("*").alias("n")).where("n > 1")
    counted = materialize(counted.withColumn("order", F.floor(F.log2("n") * 8).cast("int")))
    left, lowest = limit, None
    for order, n in sorted(((r["order"], r["count"]) for r in counted.groupBy("order").count().collect()), reverse=True):
        if n > left:
            break
        left, lowest = left - n, order
    return [] if lowest is None else [r["w"] for r in counted.where(F.col("order") >= lowest).select("w").collect()]


def compile_lexicon(words: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """Build the minimal automaton of ``words`` (bytes to ids), adding them in order and merging equal ends at once."""
    children, final, same = [{}], [False], {}
    path: list[tuple[int, int, int]] = []  # (state, byte, next state) of the last word, not merged yet

    def merge(keep: int) -> None:
        while len(path) > keep:
            state, byte, child = path.pop()
            seen = same.setdefault((final[child], tuple(children[child].items())), child)
            children[state][byte] = seen

    last = b""
    for word in sorted(words):
        common = len(os.path.commonprefix([last, word]))
        merge(common)
        state = path[-1][2] if path else 0
        for byte in word[common:]:
            children.append({})
            final.append(False)
            children[state][byte] = len(children) - 1
            path.append((state, byte, len(children) - 1))
            state = len(children) - 1
        final[state], last = True, word
    merge(0)

    below: dict[int, int] = {}  # words that end in or after a state
    stack = [0]
    while stack:
        state = stack[-1]
        todo = [c for c in children[state].values() if c not in below]
        if todo:
            stack += todo
        else:
            below[stack.pop()] = final[state] + sum(below[c] for c in children[state].values())
    number = {state: i for i, state in enumerate(sorted(below))}
    edges, target, passed = [], [], []
    for state in sorted(below):
        skipped = int(final[state])
        for byte, child in sorted(children[state].items()):
            edges.append(number[state] << 8 | byte)
            target.append(number[child])
            passed.append(skipped)
            skipped += below[child]
    ids = [words[w] for w in sorted(words)]
    length = np.array([len(x) for x in ids], np.int64)
    return {"edges": np.array(edges, np.int64), "target": np.array(target, np.int64),
            "passed": np.array(passed, np.int64), "final": np.array([final[s] for s in sorted(below)], np.int64),
            "start": np.cumsum(length) - length, "length": length,
            "pool": np.array([i for x in ids for i in x], np.int64)}


def save_lexicon(table: dict[str, np.ndarray], path: str) -> None:
    """The lengths of the parts, then the parts, all as 64-bit integers."""
    np.concatenate([[len(table[p]) for p in _PARTS], *(table[p] for p in _PARTS)]).astype(MAGIC).tofile(path)


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        held = np.memmap(path, MAGIC, "r")
        at = len(_PARTS)
        for name, size in zip(_PARTS, held[:at].tolist()):
            setattr(self, name, held[at:at + size])
            at += size

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word data[start:end] (any, if absent), and whether the lexicon has it.

        All words take their next step through the automaton together.
        """
        number, found = np.zeros(len(start), np.int64), np.zeros(len(start), bool)
        if not len(self.edges):
            return number, found
        walking, state, step = np.arange(len(start)), np.zeros(len(start), np.int64), 0
        while len(walking):
            over = start[walking] + step == end[walking]
            found[walking[over]] = self.final[state[over]] == 1
            walking, state = walking[~over], state[~over]
            edge = state << 8 | data[start[walking] + step]
            at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            there = self.edges[at] == edge
            walking, at, step = walking[there], at[there], step + 1
            number[walking] += self.passed[at]
            state = self.target[at]
        return np.where(found, number, 0), found


def ship_lexicon(spark: SparkSession, config: str, words: list[str]) -> str:
    """Compile ``words`` and send the file to all executors; returns its name there."""
    encoder = PieceEncoder(config)
    if not encoder.keeps_space:
        raise ValueError("the lexicon needs a tokenizer that keeps the space before a word")
    tokenizer = encoder.tokenizer
    ids = {}
    for word in words:
        cut = tokenizer.pre_tokenizer.pre_tokenize_str(word)
        if len(cut) == 1:
            ids[word.encode()] = [t.id for t in tokenizer.model.tokenize(cut[0][0])]
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    os.close(handle)
    save_lexicon(compile_lexicon(ids), path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=1)
def _codec(config: str, lexicon: str) -> tuple[PieceEncoder, Decoder]:
    encoder = PieceEncoder(config, Lexicon(SparkFiles.get(lexicon)))
    return encoder, Decoder(encoder.tokenizer)


class Decoder:
    """The bytes of every id, laid end to end."""

    def __init__(self, tokenizer: Tokenizer):
        byte = {letter: b for b, letter in _LETTERS.items()}
        tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        held = [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]
        self.length = np.array([len(x) for x in held], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.pool = np.frombuffer(b"".join(held), np.uint8)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, one text after the other, and the bounds of each text's bytes."""
        length = self.length[ids]
        return self.pool[ragged(self.start[ids], length)], np.append(0, np.cumsum(length))[bounds]


def encode_and_decode(docs: DataFrame, config: str, *, key: str = "doc_id", text: str = "text",
                      lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Per document: its key, ``ids`` (32-bit little-endian) and ``decoded``, the text that the ids give back.

    Bytes that are not UTF-8, which only ids from elsewhere can give, would be decoded as U+FFFD.
    """
    spark = docs.sparkSession
    ship_package(spark)
    lexicon = ship_lexicon(spark, config, frequent_words(docs, text=text, limit=lexicon_words))
    shared, kind = spark.sparkContext.broadcast(config), docs.schema[key].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _codec(shared.value, lexicon)
        for batch in batches:
            for b in ta.blocks(batch.column("t")):
                ids, bounds = encoder.encode(b.data, b.bounds)
                raw, ends = decoder.decode(ids, bounds)
                flat, raw = ids.astype("<u4").tobytes(), raw.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("k").slice(b.first, len(bounds) - 1),
                     pa.array([flat[4 * i:4 * j] for i, j in zip(bounds.tolist(), bounds[1:].tolist())], pa.binary()),
                     pa.array([raw[i:j].decode(errors="replace") for i, j in zip(ends.tolist(), ends[1:].tolist())],
                              pa.string())], ["k", "ids", "decoded"])

    return (docs.select(F.col(key).alias("k"), F.col(text).alias("t"))
            .mapInArrow(convert, f"k {kind}, ids binary, decoded string").withColumnRenamed("k", key))
