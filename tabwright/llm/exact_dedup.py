"""Exact deduplication with an extendible-hash index in shared files.

Two texts are equal when they are identical after every run of white space
(space and ``\\t\\n\\v\\f\\r``) is replaced by one space. Spark groups equal
texts by a 64-bit hash and the text itself: a collision of hashes only puts two texts on
one chain, and their bytes decide. One record for each different text goes
into the index. Its directory doubles until no bucket holds more records than
it may, and each bucket is written by the task that owns its range of hashes. A document finds its group
through the index alone: the directory names the bucket for its hash, and the bucket holds the record with its digest.

Copies are counted before they are shuffled, so a text copied a million times
costs one record per task. Null texts count as empty, and all empty texts are copies of
each other. The copy with the smallest key stays; a null key stays only where no copy has a key. Rows
that repeat key and text are marked alike; :func:`keep_first` returns one of them. An empty table gives no
rows. Other columns, whatever their names, are kept by :func:`keep_first` and left out by :func:`mark_copies`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tabwright.llm.lookup import lookup_table
from tabwright.session import work_path

#: Records in a bucket, at most (unless more share the longest prefix of hash bits).
BUCKET_RECORDS = 50_000
#: Bits of the hash that the directory tells apart, at most.
MAX_DEPTH = 16


def normalized(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def directory(records: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of every prefix of ``max_depth`` hash bits, given how many records begin with each.

    A bucket that is too full splits by the next bit of the hash.
    """
    held = [0]
    for prefix in range(1 << max_depth):
        held.append(held[-1] + records.get(prefix, 0))
    out, number, todo = [0] * (1 << max_depth), 0, [(0, 0)]
    while todo:
        prefix, depth = todo.pop()
        low, high = prefix << (max_depth - depth), (prefix + 1) << (max_depth - depth)
        if depth < max_depth and held[high] - held[low] > capacity:
            todo += [(2 * prefix + 1, depth + 1), (2 * prefix, depth + 1)]
        else:
            out[low:high] = [number] * (high - low)
            number += 1
    return out


def _prefix(hash_column: str) -> Column:
    return F.shiftrightunsigned(hash_column, 64 - MAX_DEPTH).cast("int")


def build_index(docs: DataFrame, folder: str, *, key: str = "doc_id", text: str = "text",
                bucket_records: int = BUCKET_RECORDS) -> tuple[DataFrame, DataFrame]:
    """Write one record for each different text to ``folder``, by bucket: hash, digest, ``keep_id``, ``group_size``.

    Returns the directory (``prefix``, ``bucket``) and the records.
    """
    spark = docs.sparkSession
    (docs.select(F.col(key).alias("k"), normalized(text).alias("t")).withColumn("hash", F.xxhash64("t"))
     .groupBy("hash", "t").agg(F.min("k").alias("keep_id"), F.count("*").alias("group_size"))
     .select("hash", F.sha2("t", 256).alias("digest"), "keep_id", "group_size").write.parquet(f"{folder}/records"))
    records = spark.read.parquet(f"{folder}/records").withColumn("prefix", _prefix("hash"))
    full = {r["prefix"]: r["count"] for r in records.groupBy("prefix").count().collect()}
    lookup_table(spark, directory(full, bucket_records), "prefix", "bucket").write.parquet(f"{folder}/directory")
    buckets = spark.read.parquet(f"{folder}/directory")
    (records.join(F.broadcast(buckets), "prefix").drop("prefix").repartition("bucket")
     .sortWithinPartitions("bucket", "hash").write.partitionBy("bucket").parquet(f"{folder}/index"))
    return buckets, spark.read.schema("hash long, digest string, keep_id " + docs.schema[key].dataType.simpleString()
                             + ", group_size long, bucket int").parquet(f"{folder}/index")


def find_records(docs: DataFrame, text: str, buckets: DataFrame, records: DataFrame) -> DataFrame:
    """``docs`` with the record of each text, looked up in the bucket that the directory names for its hash."""
    known = normalized(text)
    named = buckets.select(F.col("prefix").alias("#prefix"), F.col("bucket").alias("#bucket"))
    return (docs.withColumns({"#hash": F.xxhash64(known), "#digest": F.sha2(known, 256)})
            .withColumn("#prefix", _prefix("#hash")).join(F.broadcast(named), "#prefix")
            .join(records.select(F.col("bucket").alias("#bucket"), F.col("hash").alias("#hash"), F.col("digest").alias("#digest"),
                                 F.col("keep_id").alias("#keep"), F.col("group_size").alias("#size")),
                  ["#bucket", "#hash", "#digest"]))


def mark_copies(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                bucket_records: int = BUCKET_RECORDS) -> DataFrame:
    """Per document: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text."""
    index = build_index(docs, work_path(docs.sparkSession, "exact-dedup"), key=key, text=text,
                        bucket_records=bucket_records)
    found = find_records(docs.select(F.col(key).alias("#k"), F.col(text).alias("#t")), "#t", *index)
    return found.select(F.col("#k").alias(key), F.col("#keep").alias("keep_id"), F.col("#size").alias("group_size"),
                        F.col("#k").eqNullSafe(F.col("#keep")).alias("kept"), F.col("#digest").alias("text_sha256"))


def keep_first(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every group of copies, with all columns of ``docs``."""
    index = build_index(docs, work_path(docs.sparkSession, "exact-dedup"), key=key, text=text)
    found = find_records(docs, text, *index).where(F.col(key).eqNullSafe(F.col("#keep")))
    return found.dropDuplicates(["#hash", "#digest"]).select(docs.columns)
