"""Exact copies, shards and shared lines on small tables with known answers."""

import collections
import hashlib
import re
import tempfile

from pyspark.sql import functions as F

from tabwright.llm import exact_dedup as ed, line_dedup as ld, sharding as sh


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_against_a_plain_count(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", F.lit(1).alias("kept"))
    odd = [(-1, None, 1), (-2, "", 1), (-3, " \n", 1), (-4, " ", 1), (None, "x\ty", 1), (-5, "x y", 1), (None, "only", 1),
           (-6, "twice", 1), (-6, "twice", 1), (-7, "n" * 90_000, 1)]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[plain(r["text"])].append(r["doc_id"])
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, digest) for i in ids]
    got = [tuple(r) for r in ed.mark_copies(docs, bucket_records=20).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    first = ed.keep_first(docs)
    assert first.columns == docs.columns
    assert sorted(plain(r["text"]) for r in first.collect()) == sorted(groups)
    assert ed.mark_copies(docs.limit(0)).count() == 0


def test_documents_are_found_through_the_directory(spark):
    docs = spark.createDataFrame([(i, f"text {i % 40}") for i in range(90)], "doc_id long, text string")
    buckets, records = ed.build_index(docs, tempfile.mkdtemp(prefix="index-") + "/i", bucket_records=3)
    assert records.select("bucket").distinct().count() > 10
    assert ed.find_records(docs, "text", buckets, records).count() == 90
    wrong = buckets.withColumn("bucket", F.col("bucket") + 1)
    assert ed.find_records(docs, "text", wrong, records).count() == 0


def test_directory_splits_full_buckets_only():
    records = {0: 30, 1: 30, 128: 5, 255: 100}
    table = ed.directory(records, 50, max_depth=8)
    held = collections.Counter()
    for prefix, n in records.items():
        held[table[prefix]] += n
    assert sorted(held.values()) == [5, 30, 30, 100] or sorted(held.values()) == [30, 30, 5, 100]
    assert table == sorted(table) and ed.directory({}, 50, 8) == [0] * 256


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(7)]
    table = sh.fill_table(names)
    share = collections.Counter(table)
    assert max(share.values()) - min(share.values()) <= 1
    fewer = sh.fill_table(names[:-1])
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.1 * len(table)
    docs = spark.range(20_000).select(F.when(F.col("id") > 4, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
    placed = sh.place(docs, names)
    assert placed.count() == 20_000 and sorted(placed.columns) == ["doc_id", "shard", "slot"]
    counts = [r["count"] for r in placed.where("doc_id is not null").groupBy("shard").count().collect()]
    assert len(counts) == 7 and min(counts) > 2400
    folder = tempfile.mkdtemp(prefix="shards-") + "/s"
    sh.write_shards(docs, names, folder)
    assert sorted(map(str, spark.read.parquet(folder).select("doc_id", "slot", "shard").collect())) == \
        sorted(map(str, placed.select("doc_id", "slot", "shard").collect()))


def test_lines_on_many_sites_go(spark):
    rows = []
    for i in range(40):
        text = f"own {i}\n  shared by all\n\nby nine {i % 9}" + ("\non ten" if i < 10 else "") + ("\non nine" if i < 9 else "")
        rows.append((i, text, f"site{i}", 0))
    rows += [(100, None, "site1", 0), (101, "", None, 0), (102, "shared by all", None, 0), (102, "shared by all", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_removed int")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in ld.remove_shared_lines(docs).collect()}
    assert got[0] == ("own 0\n\nby nine 0\non nine", 2)
    assert got[9] == ("own 9\n\nby nine 0", 2) and got[39] == ("own 39\n\nby nine 3", 1)
    assert got[100] == (None, 0) and got[101] == ("", 0) and got[102] == ("", 1)
    assert ld.remove_shared_lines(docs).count() == len(rows)
    assert ld.remove_shared_lines(docs.limit(0)).count() == 0


def test_texts_without_shared_lines_lose_none(spark):
    docs = spark.createDataFrame([(i, f"menu\nown {i}", f"s{i}") for i in range(12)] + [(12, "x", "s1"), (13, None, None)],
                                 "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            found = ld.remove_shared_lines(docs)
            assert [r["n_removed"] for r in found.orderBy("doc_id").collect()] == [1] * 12 + [0, 0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
