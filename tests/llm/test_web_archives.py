"""Archives read back as they were written, and broken ones reported."""

import io
import struct
import tempfile
from hashlib import sha1

import pytest
import zstandard

from tabwright.llm import web_archives as wa


def test_round_trip(spark, small):
    # made-up pages: shared and empty payloads, nulls, repeated rows, one long payload, an address with a line break
    odd = [(-1, "u", None), (-2, None, ""), (None, "http://x/a b\r\nEvil: 1", "same é"), (-3, "u", "same é"), (-4, "u", "same é"),
           (-3, "u", "same é"), (-5, "u", "x" * 3_000_000), (-6, "u", "a\r\n\r\nb\r\n\r\n")]
    pages = spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url", "html")
    pages = pages.union(spark.createDataFrame(odd, pages.schema)).withColumnRenamed("url", "link")
    archives = wa.write_archives(pages, tempfile.mkdtemp(prefix="warc-") + "/a", url="link", archive_bytes=100_000)
    assert len(archives) > 3
    records = wa.read_archives(spark, archives).withColumn("key", wa.key_of("record_id")).withColumn("first", wa.key_of("refers_to"))
    rows = records.where("record_type != 'warcinfo' or problem is not null").collect()
    assert not [r["problem"] for r in rows if r["problem"]]
    texts = sorted((str(r["page_id"] if r["page_id"] is not None else ""), (r["html"] or "").encode()) for r in pages.collect())
    whole = {r["record_id"]: bytes(r["payload"]) for r in rows if r["record_type"] == "response"}
    assert len(set(whole.values())) == len(whole) == len({t for _, t in texts})
    restored = sorted((r["key"], whole[r["refers_to"] or r["record_id"]]) for r in rows)
    assert restored == texts
    for r in rows:
        payload = whole[r["refers_to"] or r["record_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), wa.payload_digest(payload))
        if payload == "same é".encode():
            assert r["record_type"] == "revisit" and r["first"] == "-3" or r["key"] == "-3"
    assert wa.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_short_payloads_are_all_stored(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    found = wa.read_archives(spark, wa.write_archives(pages, tempfile.mkdtemp(prefix="warc-") + "/a", min_bytes=3))
    assert sorted(r["record_type"] for r in found.collect() if r["record_type"] != "warcinfo") == ["response"] * 3 + ["revisit"]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = wa.write_archives(pages, tempfile.mkdtemp(prefix="warc-") + "/a")
    assert archives == [] and wa.read_archives(spark, archives).count() == 0


def test_dictionary_comes_from_the_leading_frame():
    sample = [f"<p>page {i} about the same old things</p>".encode() * 9 for i in range(300)]
    learned = wa.train_dictionary(sample, 2048)
    frames = [zstandard.ZstdCompressor(dict_data=learned).compress(s) for s in sample]
    for held in (learned.as_bytes(), zstandard.compress(learned.as_bytes())):
        lead = struct.pack("<II", wa.DICTIONARY_FRAME, len(held)) + held
        other = struct.pack("<II", wa.SKIPPABLE_FRAME + 1, 3) + b"abc"
        found = list(wa.read_frames(io.BytesIO(lead + frames[0] + other + b"".join(frames[1:]))))
        assert [content for _, content in found] == sample
        assert found[0][0] == len(lead)
    with pytest.raises(zstandard.ZstdError):
        list(wa.read_frames(io.BytesIO(frames[0])))


def test_broken_records_are_reported(spark, tmp_path):
    good = wa.page_record("urn:x-row:1:7", "http://a/", b"text", None, "2024-01-01T00:00:00Z")
    bad = [good.replace(b"text", b"tex"), good.replace(b"text", b"tent"), good.replace(b"WARC/1.1", b"HTTP/1.1"),
           good.replace(b"WARC-Date", b"Date"), good + good]
    path = tmp_path / "a.warc.zst"
    path.write_bytes(b"".join(zstandard.compress(r) for r in [good, *bad, good]) + zstandard.compress(good)[:-5])
    rows = sorted(wa.read_archives(spark, [str(path)]).collect(), key=lambda r: (r["offset"] is None, r["offset"]))
    assert [r["problem"] is None for r in rows] == [True] + [False] * len(bad) + [True, False]
    assert bytes(rows[0]["payload"]) == b"text" and rows[0]["payload_digest"] == wa.b32encode(sha1(b"text").digest()).decode()
