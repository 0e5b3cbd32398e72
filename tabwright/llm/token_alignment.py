"""Which tokens of two tokenizers cover the same text, and how often any two of them do so in a corpus.

Both encodings of a text are cut at every byte offset where a token of each ends.
What lies between two cuts is a group, and every token of one side in a group is
linked to every token of the other. In most text the tokens run in step: the ends of the
one side equal those of the other at a fixed shift of the index, the diagonal. The search doubles
its stride along a diagonal as long as all ends agree, halves it to find where they part, then walks token by token
to the next common end and goes on with the new shift. A worker follows many stretches of text side by side.

The first tokenizer is a byte-level BPE given as JSON, the second a SentencePiece BPE model;
special strings inside texts are plain text to both. The model puts a space before each
text, so the first encodes the text with that space. Null and empty texts, and texts that the model does not
give back byte for byte, have no tokens. Repeated rows and keys count as documents of their own. An empty table
gives no rows. Other columns are not returned. Long texts are encoded in stretches cut at spaces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window, functions as F
from sentencepiece import SentencePieceProcessor

from tabwright.llm import text_arrays as ta
from tabwright.llm.pieces import IdTable, PieceEncoder, byte_letters, ragged
from tabwright.llm.shared_files import locate
from tabwright.session import ship_package, work_path

BLANK = "▁"  # how the model writes a space
#: A lane, the stretch of text that is followed on its own, has about so many tokens.
LANE_TOKENS = 128
#: An id takes so many bits in the number of a pair.
ID_BITS = 20
#: Tokens whose links are listed at once, and pairs that a task counts before it hands them on.
BLOCK_TOKENS, HELD_PAIRS = 400_000, 2_000_000
#: Counts of so many pairs, the most frequent ones, are kept by every worker; others are joined.
KEPT_PAIRS = 1_000_000


class ModelEncoder:
    """Ids of a SentencePiece BPE model, each distinct chunk (spaces and what follows up to the next space) once."""

    def __init__(self, model: bytes):
        sp = self.model = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        pieces = [sp.id_to_piece(i) for i in range(size)]
        if any(BLANK in p.lstrip(BLANK) for p in pieces) or not any(map(sp.is_byte, range(size))):
            raise ValueError("this model's pieces hold spaces after other characters, or it lacks a byte fallback")
        self.bytes = [bytes([int(p[3:-1], 16)]) if sp.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.length = np.array([*map(len, self.bytes), 0])
        self.lost = size  # stands for a chunk that the model changes
        self.known = IdTable()

    def _ids(self, chunks: list[bytes]) -> list[list[int]]:
        found = self.model.encode([c[1:].decode() for c in chunks], num_threads=1)  # the model adds the first space itself
        blank = [self.model.piece_to_id(BLANK)]
        found = [blank if c == b" " else ids for c, ids in zip(chunks, found)]
        return [ids if b"".join(map(self.bytes.__getitem__, ids)) == c else [self.lost] for c, ids in zip(chunks, found)]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, which begin with a space or are empty, and the bounds of each text's ids."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        if len(self.known.keys) > self.known.limit:
            self.known.clear()
        blank, begin = data == 32, np.zeros(len(data), bool)
        begin[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        begin[1:] |= blank[1:] & ~blank[:-1]
        start = np.flatnonzero(begin)
        end = np.append(start[1:], len(data))
        keys, one, same = np.unique(ta.SpanHasher(data)(start, end), return_index=True, return_inverse=True)
        _, found = self.known.find(keys)
        new = np.flatnonzero(~found)
        if len(new):
            raw = data.tobytes()
            self.known.add(keys[new], self._ids([raw[a:b] for a, b in zip(start[one[new]].tolist(), end[one[new]].tolist())]))
        at, _ = self.known.find(keys)
        at = at[same]
        length = self.known.length[at]
        total = np.append(0, np.cumsum(length))
        return self.known.pool[ragged(self.known.start[at], length)], total[np.searchsorted(start, bounds)]


def find_common_ends(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for the tokens of both sides that end where one of the other side does.

    ``a`` and ``b`` are ascending ends with the same last value. A lane begins with tokens ``first_a[k]`` and
    ``first_b[k]``, just behind a common end, and runs up to the next lane.
    """
    cuts = np.zeros(len(a) + 1, np.int32), np.zeros(len(b) + 1, np.int32)
    sums = [np.append(np.uint64(0), np.cumsum(ta.mix(x.astype(np.uint64)))) for x in (a, b)]
    i, j, stop_i, stop_j = first_a, first_b, np.append(first_a[1:], len(a)), np.append(first_b[1:], len(b))
    stride, growing = np.ones(len(i), np.int64), np.ones(len(i), bool)
    while len(i):
        stride = np.minimum(stride, np.minimum(stop_i - i, stop_j - j))
        to_i, to_j = i + stride, j + stride
        level = sums[0][to_i] - sums[0][i] == sums[1][to_j] - sums[1][j]  # all ends of the stretch agree
        for cut, begin, end in ((cuts[0], i[level], to_i[level]), (cuts[1], j[level], to_j[level])):
            cut[begin] += 1
            cut[end] -= 1
        apart = ~level & (stride == 1)
        ahead = a[i] < b[j]
        i, j = np.where(level, to_i, i + (apart & ahead)), np.where(level, to_j, j + (apart & ~ahead))
        growing &= level
        stride = np.where(growing, 2 * stride, stride >> 1)
        growing |= stride == 0
        stride = np.maximum(stride, 1)
        left = i < stop_i
        if not left.all():
            i, j, stop_i, stop_j, stride, growing = (x[left] for x in (i, j, stop_i, stop_j, stride, growing))
    return np.cumsum(cuts[0][:-1]) > 0, np.cumsum(cuts[1][:-1]) > 0


def lanes(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray, size: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """First tokens of lanes of about ``size`` tokens, given those of all texts: more begin at common ends within long texts."""
    at, found = np.arange(size, len(a), size), [first_a]
    for _ in range(size // 4):
        there = b[np.minimum(np.searchsorted(b, a[at - 1]), len(b) - 1)] == a[at - 1]
        found.append(at[there])
        at = at[~there] + 1
        at = at[at < len(a)]
        if not len(at):
            break
    start = np.unique(np.concatenate(found))
    return start, np.searchsorted(b, np.append(0, a)[start], "right")


_NAMES = np.zeros((1 << ID_BITS, 8), np.uint8)


def _names(size: int) -> np.ndarray:
    """Ids below ``size`` as decimal text in seven bytes, padded with zero bytes; the eighth is free."""
    if not _NAMES[size - 1, 0]:
        _NAMES[:size] = np.array([str(i).encode() for i in range(size)], "S8").view(np.uint8).reshape(size, 8)
    return _NAMES


class Aligner:
    def __init__(self, config: str, model: bytes):
        parts = json.loads(config)
        parts["added_tokens"] = []  # special strings are plain text
        words = parts["model"]["vocab"]
        if parts["pre_tokenizer"]["type"] != "ByteLevel" or not all(c in words for c in byte_letters().values()):
            raise ValueError("the first tokenizer has to be a byte-level BPE that knows all bytes")
        self.a, self.b = PieceEncoder(json.dumps(parts)), ModelEncoder(model)
        self.length_a = np.zeros(max(words.values()) + 1, np.int64)
        self.length_a[list(words.values())] = list(map(len, words))
        if max(len(self.length_a), self.b.lost) >= 1 << ID_BITS:
            raise ValueError(f"vocabularies of more than {1 << ID_BITS} ids are not supported")

    def align(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """For both sides: ids, flags of tokens that end a group, and each text's bounds in them."""
        filled = bounds[:-1] < bounds[1:]
        spaced = np.insert(data, bounds[:-1][filled], 32)
        bounds = bounds + np.append(0, np.cumsum(filled))
        if len(bounds) > 2 or len(spaced) <= 2 * ta.BLOCK_BYTES:
            return self._align(spaced, bounds)
        cuts = ta.stretches(spaced)
        parts = [self._align(spaced[i:j], np.array([0, j - i])) for i, j in zip(cuts, cuts[1:])]
        if not all(len(p[0]) for p in parts):
            return self._align(spaced[:0], np.zeros(2, np.int64))
        a, b, last_a, last_b = (np.concatenate([p[k] for p in parts]) for k in range(4))
        return a, b, last_a, last_b, np.array([0, len(a)]), np.array([0, len(b)])

    def _align(self, spaced: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        a, at_a = self.a.encode(spaced, bounds)
        b, at_b = self.b.encode(spaced, bounds)
        lost = np.flatnonzero(b == self.b.lost)
        if len(lost):
            good = np.ones(len(bounds) - 1, bool)
            good[np.searchsorted(at_b, lost, "right") - 1] = False
            sizes = [np.where(good, np.diff(at), 0) for at in (at_a, at_b)]
            a, b = a[ragged(at_a[:-1], sizes[0])], b[ragged(at_b[:-1], sizes[1])]
            at_a, at_b = (np.append(0, np.cumsum(s)) for s in sizes)
        if not len(a):
            return a, b, np.zeros(0, bool), np.zeros(0, bool), at_a, at_b
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.b.length[b])
        some = at_a[:-1] < at_a[1:]
        return a, b, *find_common_ends(end_a, end_b, *lanes(end_a, end_b, at_a[:-1][some], at_b[:-1][some])), at_a, at_b


def write_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """The groups of many texts as ``a1,a2|b1;a3|b2,b3;``, in eight bytes for each token, padded with zero bytes."""
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    until_a, until_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
    place_a, place_b = np.arange(len(a)) + until_b[group_a], np.arange(len(b)) + until_a[group_b]
    names = _names(int(max(a.max(), b.max())) + 1)
    out = np.zeros((len(a) + len(b), 8), np.uint8)
    out[place_a], out[place_b] = names[a], names[b]
    out[place_a, 7] = np.where(last_a, ord("|"), ord(","))
    out[place_b, 7] = np.where(last_b, ord(";"), ord(","))
    return out


def links_of(last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """How many tokens of the second side each token of the first is linked to."""
    return np.diff(np.flatnonzero(last_b), prepend=-1)[np.cumsum(last_a) - last_a]


def list_links(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """The pair numbers of all links, in the order of the first side's tokens."""
    links, begin = links_of(last_a, last_b), np.append(0, np.flatnonzero(last_b) + 1)
    return np.repeat(a.astype(np.int64) << ID_BITS, links) | b[ragged(begin[np.cumsum(last_a) - last_a], links)]


# --- on tables -----------------------------------------------------------------------------------------------------

_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_PACKED = "a binary, b binary, last_a binary, last_b binary"


@lru_cache(maxsize=1)
def _aligner(config: str, model: bytes) -> Aligner:
    return Aligner(config, model)


def align_tokens(docs: DataFrame, config: str, model: bytes, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text twice and align the tokens.

    Per row: a number ``row``, the key, counts of tokens, groups and links, the SHA-256 of the groups written as
    ``a1,a2|b1;a3|b2`` (empty without tokens), the ids ``a`` and ``b`` (16 or 32 bits each, little-endian), and
    ``last_a`` and ``last_b``: one bit for each token, set where it ends a group.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((config, model))
    kind = docs.schema[key].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        width = "<u2" if max(len(aligner.length_a), aligner.b.lost) <= 1 << 16 else "<u4"
        for batch in batches:
            for block in ta.blocks(batch.column("t")):
                a, b, last_a, last_b, at_a, at_b = aligner.align(block.data, block.bounds)
                n = len(block.bounds) - 1
                marks, spans = [""] * n, list(zip(at_a.tolist(), at_a[1:].tolist(), at_b.tolist(), at_b[1:].tolist()))
                if len(a):
                    written = write_groups(a, b, last_a, last_b)
                    marks = [sha256(written[i + k:j + m].tobytes().translate(None, b"\0")[:-1]).hexdigest() if j > i else ""
                             for i, j, k, m in spans]
                a, b = a.astype(width), b.astype(width)
                packed = [[a[i:j].tobytes() for i, j, *_ in spans], [b[k:m].tobytes() for *_, k, m in spans],
                          [np.packbits(last_a[i:j]).tobytes() for i, j, *_ in spans],
                          [np.packbits(last_b[k:m]).tobytes() for *_, k, m in spans]]
                part = batch.slice(block.first, n)
                counts = [np.diff(at_a), np.diff(at_b), ta.per_text(last_a, at_a),
                          ta.per_text(links_of(last_a, last_b) if len(a) else np.zeros(0, np.int64), at_a)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("k"), *map(pa.array, counts), pa.array(marks, pa.string()),
                     *(pa.array(x, pa.binary()) for x in packed)],
                    ["row", "k", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "last_a", "last_b"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(align, f"row long, k {kind}, {_ALIGNED}, {_PACKED}").withColumnRenamed("k", key)


def _unpack(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, row after the last, pairs of all links and bounds of each row's links, for some rows at a time."""
    size, row = batch.column("n_links").to_numpy(), 0
    total = np.append(0, np.cumsum(size))
    while row < len(batch):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + BLOCK_TOKENS, "right")) - 1)
        part = batch.slice(row, stop - row)
        sides = []
        for ids, last, n in (("a", "last_a", "n_a"), ("b", "last_b", "n_b")):
            counts = part.column(n).to_pylist()
            raw = [x.as_buffer() for x in part.column(ids)]
            width = next((x.size // n for x, n in zip(raw, counts) if n), 4)
            sides.append(np.frombuffer(b"".join(raw), f"<u{width}"))
            flags = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n) for x, n in zip(part.column(last), counts)]
            sides.append(np.concatenate(flags).astype(bool))
        a, last_a, b, last_b = sides
        pairs = list_links(a, b, last_a, last_b) if len(a) else np.zeros(0, np.int64)
        yield row, stop, pairs, total[row:stop + 1] - total[row]
        row = stop


def _merge_counts(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    return pairs, np.bincount(at, np.concatenate([n for _, n in found]), len(pairs)).astype(np.int64)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Every linked pair of ids: ``pair`` (its number), ``n`` documents that hold it and whether no pair with the same first id has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for first, stop, pairs, bounds in _unpack(batch):
                owner = np.repeat(np.arange(stop - first), np.diff(bounds))
                once = np.unique(owner << 2 * ID_BITS | pairs) & (1 << 2 * ID_BITS) - 1
                found.append(np.unique(once, return_counts=True))
                held += len(found[-1][0])
                if held > HELD_PAIRS:
                    found = [_merge_counts(found)]
                    held = len(found[0][0])
                if held > HELD_PAIRS // 2 and len(found) == 1:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found[0])), ["pair", "n"])
                    found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _merge_counts(found))), ["pair", "n"])

    counted = (aligned.select("n_a", "n_b", "n_links", "a", "b", "last_a", "last_b").mapInArrow(count, "pair long, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")))
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))  # at most one row for each id of the second side
    return counted.withColumn("best", F.col("n") == highest)


@lru_cache(maxsize=1)
def _kept_pairs(folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    system, path = locate(folder)
    schema = pa.schema([("pair", pa.int64()), ("n", pa.int64()), ("best", pa.bool_())])
    table = ds.dataset(path, schema, "parquet", system).to_table().sort_by("pair")
    return tuple(table.column(c).to_numpy() for c in ("pair", "n", "best"))


def rate_links(aligned: DataFrame, pairs: DataFrame, *, kept: int = KEPT_PAIRS) -> DataFrame:
    """Add ``n_best``, the links whose pair is its first id's most common one, and ``count_sum``, the pairs' counts over all links.

    ``pairs`` comes from ``count_pairs``. Workers keep the counts of the most common pairs, ``kept`` at most; links of
    other pairs are joined with them. Both tables are read more than once, so store them first.
    """
    spark = aligned.sparkSession
    ship_package(spark)
    left, low = kept, 64
    for r in pairs.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect():
        if r["count"] > left:
            break
        left, low = left - r["count"], r["power"]
    folder = work_path(spark, "pairs")
    pairs.where(F.log2("n") >= low).write.parquet(folder)
    small = [c for c in aligned.columns if c not in ("a", "b", "last_a", "last_b")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = _kept_pairs(folder)
        for batch in batches:
            for first, stop, found, bounds in _unpack(batch):
                at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
                there = known[at] == found if len(known) else np.zeros(len(found), bool)
                n, top = np.zeros(len(found), np.int64), np.zeros(len(found), bool)
                n[there], top[there] = counts[at[there]], best[at[there]]
                missing = np.append(0, np.cumsum(~there))[bounds]
                part = batch.slice(first, stop - first)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in small), pa.array(ta.per_text(top, bounds)), pa.array(ta.per_text(n, bounds)),
                     pa.ListArray.from_arrays(pa.array(missing, pa.int32()), pa.array(found[~there]))],
                    [*small, "n_best", "count_sum", "rest"])

    out = work_path(spark, "rated")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*small).schema)
    aligned.mapInArrow(rate, f"{kinds}, n_best long, count_sum long, rest array<long>").write.parquet(out)
    rated = spark.read.parquet(out)
    rare = (rated.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
            .join(pairs, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                                    F.sum(F.col("times") * F.col("n")).alias("more")))
    return (rated.drop("rest").join(rare, "row", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0))).drop("more_best", "more"))
