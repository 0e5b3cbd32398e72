"""Token ids of a corpus in raw binary shards, with an index that finds any document by its key.

Layout of a store folder:

* ``ids/<name>``: shards of little-endian ids without any framing, 16 bits each
  where the vocabulary allows it, else 32. Documents follow each other in
  ascending key order, each closed by an end id.
* ``entries``: a Parquet table of where each document lies (also the list of
  shards that count: a task that was run twice leaves a file nobody refers to).
* ``index/<bucket>.<name>``: minimal perfect hash functions. Keys are dealt to buckets
  of bounded size by hash; a bucket maps its n keys to the slots 0..n-1, and a
  slot holds a fingerprint of its key, the shard and the place in it. Keys whose hash another
  key has too stand behind the slots, told apart by their fingerprints. Finding
  one document reads one bucket and one range of one shard, whatever the size
  of the store.

Null texts count as empty and hold the end id only. A null key is a key like
any other, sorted first. Documents that repeat a key are all stored; they are
told apart by ``copy`` (0, 1, ... in the order of their texts). Columns other than key and text
are not stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabwright.llm import text_arrays as ta
from tabwright.llm.pieces import PieceEncoder
from tabwright.llm.shared_files import locate, read_arrays, write_arrays
from tabwright.session import ship_package

#: A shard is closed after the block that takes it past so many ids.
SHARD_IDS = 64_000_000
#: Keys in a bucket of the index, on average.
BUCKET_KEYS = 100_000
#: Bytes of payload read from a shard at once.
READ_BYTES = 2 << 20


@lru_cache(maxsize=2)
def piece_encoder(config: str) -> PieceEncoder:
    """One encoder for each worker process; it remembers pieces from task to task."""
    return PieceEncoder(config)


# --- minimal perfect hashing -------------------------------------------------------------------------------------

def build_perfect_hash(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Map the distinct 64-bit keys among ``keys`` one to one to 0..n-1.

    Keys fall on a bit array twice their number; those that stand alone mark
    their bit, the others try again on a next, smaller array. A key's value is the
    number of marked bits before its own.
    """
    sizes, words, level, keys = [], [], 0, np.unique(keys)
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        at = ta.mix(keys + np.uint64(level)) % np.uint64(size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        sizes.append(size)
        words.append(np.packbits(alone, bitorder="little").view(np.uint64))
        keys, level = keys[~alone[at]], level + 1
    bits = np.concatenate([*words, np.zeros(1, np.uint64)])
    before = np.append(0, np.cumsum(np.bitwise_count(bits)))[:-1]
    return {"sizes": np.array(sizes, np.int64), "bits": bits, "before": before.astype(np.int64)}


def perfect_hash(table: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The values of keys; -1 where a key is surely not in the table (others may get any value)."""
    out, rest, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(table["sizes"].tolist()):
        at = ta.mix(keys[rest] + np.uint64(level)) % np.uint64(size)
        word, bit = base + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        held = table["bits"][word]
        hit = (held >> bit) & np.uint64(1) == 1
        lower = np.bitwise_count(held & ((np.uint64(1) << bit) - np.uint64(1)))
        out[rest[hit]] = (table["before"][word] + lower)[hit]
        rest, base = rest[~hit], base + size // 64
    return out


def index_keys(keys: np.ndarray) -> dict[str, np.ndarray]:
    """A perfect hash of ``keys``, the ``slot`` of every key, and ``again``: the keys behind the slots, which repeat one before them."""
    table, later = build_perfect_hash(keys), np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    slot = perfect_hash(table, keys)
    slot[later] = len(keys) - later.sum() + np.arange(later.sum())
    return {**table, "slot": slot, "again": keys[later]}


def find_slots(table: dict[str, np.ndarray], keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The slot whose key and fingerprint (``table["mark"]``) are asked for; -1 where there is none."""
    slot = perfect_hash(table, keys)
    slot[(slot < 0) | (table["mark"][slot] != marks)] = -1
    for i, key in enumerate(table["again"].tolist(), len(table["mark"]) - len(table["again"])):
        slot[(keys == key) & (marks == table["mark"][i])] = i
    return slot


# --- writing -------------------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class TokenStore:
    folder: str
    width: int  # bytes of an id
    buckets: int


def _with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    bounds = bounds + np.arange(len(bounds))
    out = np.empty(len(ids) + len(bounds) - 1, ids.dtype)
    closing = np.zeros(len(out), bool)
    closing[bounds[1:] - 1] = True
    out[closing], out[~closing] = end_id, ids
    return out, bounds


def write_store(docs: DataFrame, config: str, folder: str, *, end_id: int, key: str = "doc_id", text: str = "text",
                shard_ids: int = SHARD_IDS, bucket_keys: int = BUCKET_KEYS) -> TokenStore:
    """Encode every text with the tokenizer ``config`` (JSON) and write ids, entries and index to ``folder``.

    ``folder`` must be new and lie on storage that all executors share.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = PieceEncoder(config).tokenizer.get_vocab_size()
    width = 2 if max(size, end_id + 1) <= 1 << 16 else 4
    kind = docs.schema[key].dataType.simpleString()
    config = spark.sparkContext.broadcast(config)
    ordered = (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).repartitionByRange("k")
               .sortWithinPartitions("k", "t"))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(config.value), TaskContext.get().partitionId()
        system, path = locate(f"{folder}/ids")
        system.create_dir(path, recursive=True)
        shard, out, used, last, copy = -1, None, 0, (), 0
        try:
            for batch in batches:
                for b in ta.blocks(batch.column("t")):
                    if out is None or used >= shard_ids:
                        if out is not None:
                            out.close()
                        shard, used, name = shard + 1, 0, f"{part:06d}-{shard + 1:04d}-{uuid.uuid4().hex}"
                        out = system.open_output_stream(f"{path}/{name}")
                    ids, bounds = _with_end(*encoder.encode(b.data, b.bounds), end_id)
                    out.write(ids.astype(f"<u{width}").data)
                    keys = batch.column("k").slice(b.first, len(bounds) - 1)
                    copies = []
                    for k in keys.to_pylist():
                        last, copy = (k,), copy + 1 if last == (k,) else 0
                        copies.append(copy)
                    n = len(keys)
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(copies, pa.int64()), pa.array([part] * n, pa.int32()),
                         pa.array([shard] * n, pa.int32()), pa.array([name] * n), pa.array(bounds[:-1] + used),
                         pa.array(np.diff(bounds))], ["key", "copy", "part", "shard", "name", "at", "n"])
                    used += len(ids)
        finally:
            if out is not None:
                out.close()

    ordered.mapInArrow(write_shards, f"key {kind}, copy long, part int, shard int, name string, at long, n long"
                       ).write.parquet(f"{folder}/entries")
    return _write_index(spark, folder, width, bucket_keys)


def _hashed(df: DataFrame, buckets: int) -> DataFrame:
    return (df.withColumn("h", F.xxhash64("key", "copy"))
            .withColumn("mark", F.shiftrightunsigned(F.xxhash64(F.lit(1), "key", "copy"), 32))  # the fingerprint
            .withColumn("bucket", F.pmod(F.xxhash64("h"), F.lit(buckets)).cast("int")))


def _write_index(spark: SparkSession, folder: str, width: int, bucket_keys: int) -> TokenStore:
    entries = spark.read.parquet(f"{folder}/entries")
    shards = entries.groupBy("part", "shard", "name").agg(F.sum("n").alias("n"), F.count("*").alias("docs")).collect()
    shards.sort(key=lambda r: (r["part"], r["shard"]))
    buckets = max(1, -(-sum(r["docs"] for r in shards) // bucket_keys))
    write_arrays(folder, "shards", name=np.array([r["name"] for r in shards], str),
                 start=np.cumsum([0] + [r["n"] for r in shards])[:-1].astype(np.int64))
    order = spark.sparkContext.broadcast({r["name"]: i for i, r in enumerate(shards)})

    def write_bucket(key: tuple, table: pa.Table) -> pa.Table:
        h = table.column("h").to_numpy().view(np.uint64)
        found = index_keys(h)
        slot = found.pop("slot")
        held = {"mark": table.column("mark").to_numpy().astype(np.uint32),
                "shard": np.array([order.value[x] for x in table.column("name").to_pylist()], np.int32),
                "at": table.column("at").to_numpy(), "n": table.column("n").to_numpy()}
        for name, values in held.items():
            found[name] = np.empty_like(values)
            found[name][slot] = values
        name = f"{key[0].as_py()}.{uuid.uuid4().hex}"
        write_arrays(f"{folder}/index", name, **found)
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "file": [name]})

    (_hashed(entries, buckets).select("bucket", "h", "mark", "name", "at", "n").groupBy("bucket")
     .applyInArrow(write_bucket, "bucket int, file string").write.parquet(f"{folder}/buckets"))
    return TokenStore(folder, width, buckets)


# --- reading -------------------------------------------------------------------------------------------------------

def find_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Look up ``keys`` (columns ``key`` and ``copy``) in the index: adds shard, place and length.

    Keys that the store does not hold are left out; one in four thousand million may slip through.
    """
    spark = keys.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast(
        {r["bucket"]: r["file"] for r in spark.read.parquet(f"{store.folder}/buckets").collect()})
    folder, kind = store.folder, keys.schema["key"].dataType.simpleString()

    def look_up(key: tuple, table: pa.Table) -> pa.Table:
        if (name := files.value.get(key[0].as_py())) is None:
            found = {"mark": np.zeros(0, np.uint32)}
            slot = np.full(len(table), -1)
        else:
            found = read_arrays(f"{folder}/index", name)
            slot = find_slots(found, table.column("h").to_numpy().view(np.uint64), table.column("mark").to_numpy())
        table, slot = table.filter(pa.array(slot >= 0)), slot[slot >= 0]
        held = {k: found[k][slot] if len(slot) else np.zeros(0, np.int64) for k in ("shard", "at", "n")}
        return pa.table({"key": table.column("key"), "copy": table.column("copy"),
                         "shard": held["shard"].astype(np.int32), "at": held["at"], "n": held["n"]})

    return (_hashed(keys.select("key", F.col("copy").cast("long")), store.buckets).groupBy("bucket")
            .applyInArrow(look_up, f"key {kind}, copy long, shard int, at long, n long"))


def read_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """The ids of documents, found by key: ``key, copy, start, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds 32-bit
    little-endian ids. Each shard is read from front to back, one range for neighbouring documents.
    """
    spark = keys.sparkSession
    shards = spark.sparkContext.broadcast(read_arrays(store.folder, "shards"))
    folder, width, kind = store.folder, store.width, keys.schema["key"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = locate(f"{folder}/ids")
        names, starts, opened, f = shards.value["name"], shards.value["start"], None, None
        for batch in batches:
            shard, at, n = (batch.column(c).to_numpy() for c in ("shard", "at", "n"))
            row = 0
            while row < len(shard):
                near = np.flatnonzero((shard[row:] != shard[row]) | ((at + n)[row:] - at[row] > READ_BYTES // width))
                stop = row + max(1, int(near[0]) if len(near) else len(shard) - row)
                if opened != shard[row]:
                    if f is not None:
                        f.close()
                    opened, f = shard[row], system.open_input_file(f"{path}/{names[shard[row]]}")
                f.seek(int(at[row]) * width)
                held = np.frombuffer(f.read(int((at[stop - 1] + n[stop - 1] - at[row]) * width)), f"<u{width}")
                held, low = held.astype("<u4").tobytes(), (at[row:stop] - at[row]) * 4
                part = batch.slice(row, stop - row)
                ids = [held[a:b] for a, b in zip(low.tolist(), (low + n[row:stop] * 4).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("copy"), pa.array(starts[opened] + at[row:stop]),
                     pa.array(ids, pa.binary())], ["key", "copy", "start", "ids"])
                row = stop
        if f is not None:
            f.close()

    return (find_documents(store, keys).repartition("shard").sortWithinPartitions("shard", "at")
            .mapInArrow(read, f"key {kind}, copy long, start long, ids binary"))
