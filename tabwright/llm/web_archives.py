"""Web pages in WARC archives compressed with Zstandard: one frame per record and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary; every
further frame is one record, so a reader can start at any of them. Payloads that occur
more than once are stored once: the other records are revisits, which name the record that has the
payload and its digest and length.

Null payloads count as empty. Null addresses are written as the record's own id. A null
key is the smallest key and comes back as null. Rows that repeat key and payload get
records of their own. An empty table gives no archives; other columns are not stored. A payload
has to fit in a worker's memory a few times over.
"""

from __future__ import annotations

import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabwright.llm.shared_files import locate
from tabwright.session import ship_package, work_path

#: Magic number of the skippable frame that holds a dictionary, of all skippable frames (last digit open) and of data frames.
DICTIONARY_FRAME, SKIPPABLE_FRAME, DATA_FRAME = 0x184D2A5D, 0x184D2A50, 0xFD2FB528
#: Size of a dictionary, and how many bytes of an archive's first payloads it is trained on.
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20
#: An archive is closed after so many compressed bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 256 << 10
#: Payload bytes in a batch of rows on their way back to Spark.
BATCH_BYTES = 4 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
RECORDS = ("archive string, offset long, record_type string, record_id string, refers_to string, target_uri string, "
           "payload_bytes long, payload_digest string, payload binary, problem string")


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record_id(key: Column | str, row: Column | str) -> Column:
    """The address of a record: the row's number, then its key (left out where null)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit("urn:x-row:"), row, F.coalesce(F.concat(F.lit(":"), F.url_encode(key.cast("string"))), F.lit("")))


def key_of(record: Column | str) -> Column:
    """The key in a record's address, as text."""
    return F.url_decode(F.regexp_extract(record, "^urn:x-row:[0-9]+:(.*)$", 1))


# --- writing -------------------------------------------------------------------------------------------------------

def format_record(kind: str, address: str, date: str, block: bytes, **fields: str) -> bytes:
    """A whole record; ``fields`` are further headers, with _ for -."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{address}>", f"WARC-Date: {date}",
             *(f"{name.replace('_', '-')}: {value}" for name, value in fields.items()), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def page_record(address: str, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """A response, or a revisit where ``first`` is the address of the record that has the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC_Target_URI": quote(url, safe="%/:?#[]@!$&'()*+,;=~") if url else address,
              "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}", "Content_Type": "application/http; msgtype=response"}
    if first is None:
        return format_record("response", address, date, head + payload, **fields)
    return format_record("revisit", address, date, head, **fields, WARC_Refers_To=f"<{first}>", WARC_Profile=PROFILE)


def train_dictionary(payloads: list[bytes], size: int = DICTIONARY_BYTES) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for payloads like these; None where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(size, payloads, k=256, d=8)
    except zstandard.ZstdError:
        return None


class ArchiveWriter:
    def __init__(self, out, sample: list[bytes], date: str):
        self.out, self.records = out, 0
        learned = train_dictionary(sample)
        self.bytes = 0
        if learned is not None:
            held = zstandard.compress(learned.as_bytes())
            self._put(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held)
        self.compressor = zstandard.ZstdCompressor(dict_data=learned, write_checksum=True, write_content_size=True)
        self.write(format_record("warcinfo", f"urn:uuid:{uuid.uuid4()}", date, b"format: WARC File Format 1.1\r\n",
                                 Content_Type="application/warc-fields"))

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.bytes += len(data)

    def write(self, record: bytes) -> None:
        self._put(self.compressor.compress(record))
        self.records += 1


def mark_repeats(pages: DataFrame, *, key: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """Address, url and payload of every row, and the address of the row that stores the payload where it is another.

    Of rows with equal payloads of at least ``min_bytes``, the one with the largest key stores it. ``pages`` is read twice and must
    give its rows in the same order again, as stored tables do.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
                        F.monotonically_increasing_id().alias("row"))
    mark = F.sha2("payload", 256)
    path = work_path(pages.sparkSession, "repeats")
    (rows.where(F.octet_length("payload") >= min_bytes).groupBy(mark.alias("of"))
     .agg(F.max(F.struct("key", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
     .select("of", F.col("first.row").alias("first_row"), record_id("first.key", "first.row").alias("first")).write.parquet(path))
    found = pages.sparkSession.read.parquet(path)
    return (rows.withColumn("mark", mark).join(found, F.col("mark") == F.col("of"), "left")
            .select(record_id("key", "row").alias("address"), "url", "payload",
                    F.when(F.col("first_row") != F.col("row"), F.col("first")).alias("first")))


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> list[str]:
    """Write one record per row to archives in ``folder`` (new, on shared storage); returns the archives' paths.

    Only the returned archives count: a task that was run twice leaves files that are not among them.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = locate(folder)
        system.create_dir(path, recursive=True)
        writer, done = None, []
        for batch in batches:
            for i in range(len(batch)):
                if writer is None:
                    name, sample, used = f"{uuid.uuid4().hex}.warc.zst", [], 0
                    for x in batch.column("payload")[i:]:
                        if used > SAMPLE_BYTES:
                            break
                        sample.append(x.as_py())
                        used += len(sample[-1])
                    writer = ArchiveWriter(system.open_output_stream(f"{path}/{name}", compression=None), sample, date)
                address, link, held, first = (batch.column(c)[i].as_py() for c in ("address", "url", "payload", "first"))
                writer.write(page_record(address, link, held, first, date))
                if writer.bytes >= archive_bytes:
                    writer.out.close()
                    done.append((name, writer.records))
                    writer = None
        if writer is not None:
            writer.out.close()
            done.append((name, writer.records))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.int64())],
                                         ["archive", "records"])

    marked = mark_repeats(pages, key=key, url=url, payload=payload, min_bytes=min_bytes)
    marked.mapInArrow(write, "archive string, records long").write.parquet(f"{folder}/_archives")
    return [f"{folder}/{r['archive']}" for r in spark.read.parquet(f"{folder}/_archives").select("archive").collect()]


# --- reading -------------------------------------------------------------------------------------------------------

def read_frames(f) -> Iterator[tuple[int, bytes]]:
    """Place and content of every data frame; a dictionary in the leading skippable frame serves them all."""
    data, at = f.read(READ_BYTES), 0
    decompressor = zstandard.ZstdDecompressor()
    while data:
        while len(data) < 8 and (more := f.read(READ_BYTES)):
            data += more
        magic, size = struct.unpack("<II", data[:8].ljust(8, b"\0"))
        if magic & ~0xF == SKIPPABLE_FRAME:
            while len(data) < 8 + size:
                if not (more := f.read(max(READ_BYTES, 8 + size - len(data)))):
                    raise ValueError("the file ends within a skippable frame")
                data += more
            held, data = data[8:8 + size], data[8 + size:]
            if at == 0 and magic == DICTIONARY_FRAME:
                if held[:4] == struct.pack("<I", DATA_FRAME):
                    held = zstandard.decompress(held)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
        else:
            frame, parts, used = decompressor.decompressobj(), [], 0
            while True:
                parts.append(frame.decompress(data))
                used += len(data)
                if frame.eof:
                    break
                if not (data := f.read(READ_BYTES)):
                    raise ValueError("the file ends within a frame")
            data = frame.unused_data
            yield at, b"".join(parts)
            at += used - len(data)
        data = data or f.read(READ_BYTES)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record that fills a whole frame; ``ValueError`` says what is wrong with it."""
    head, end, block = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not end or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("no WARC version line")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"not a header: {line[:80]}")
        headers[name.strip().title()] = value.strip()
    if missing := [name for name in REQUIRED if name.title() not in headers]:
        raise ValueError(f"no {missing[0]}")
    length = headers["Content-Length"]
    if not re.fullmatch("[0-9]+", length) or int(length) + 4 != len(block) or not block.endswith(b"\r\n\r\n"):
        raise ValueError(f"Content-Length {length[:20]} but {len(block) - 4} bytes")
    return headers, block[:-4]


def _row(record: bytes) -> dict:
    headers, block = parse_record(record)
    kind, digest = headers["Warc-Type"], headers.get("Warc-Payload-Digest", "")
    payload, size = block, len(block)
    if headers.get("Content-Type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*([0-9]+)\s*$", head)
        size = int(told[1]) if told else len(payload)
        if kind != "revisit" and size != len(payload):
            raise ValueError(f"HTTP Content-Length {size} but {len(payload)} bytes")
    if kind != "revisit" and digest.startswith("sha1:") and digest[5:].upper() != payload_digest(payload):
        raise ValueError("the payload does not match its digest")
    strip = lambda name: headers[name].strip("<>") if name in headers else None
    return {"record_type": kind, "record_id": strip("Warc-Record-Id"), "refers_to": strip("Warc-Refers-To"),
            "target_uri": strip("Warc-Target-Uri"), "payload_bytes": size, "payload_digest": digest.rpartition(":")[2] or None,
            "payload": payload if kind != "revisit" else None}


def read_archives(spark: SparkSession, archives: list[str], *, payloads: bool = True) -> DataFrame:
    """All records of the archives, each checked for its headers, lengths and digest.

    ``problem`` says what is wrong with a record, else null. Where a frame is broken the rest of its archive cannot be read; the last
    row of that archive says so. A revisit has the length and digest of the full payload but null for the payload itself.
    ``payloads=False`` leaves all payloads out after checking them.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(archives)
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
                        ("refers_to", pa.string()), ("target_uri", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])

    def rows(name: str) -> Iterator[dict]:
        system, path = locate(name)
        with system.open_input_file(path) as f:
            try:
                for at, record in read_frames(f):
                    try:
                        found = _row(record)
                    except ValueError as wrong:
                        found = {"problem": str(wrong)}
                    yield {"archive": name, "offset": at, **found}
            except (ValueError, zstandard.ZstdError) as wrong:
                yield {"archive": name, "problem": f"unreadable from here on: {wrong}"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column("id").to_pylist():
                held, used = [], 0
                for row in rows(shared.value[i]):
                    if not payloads:
                        row["payload"] = None
                    held.append(row)
                    used += 500 + len(row.get("payload") or b"")
                    if used >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, used = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.range(0, len(archives), 1, max(1, len(archives))).mapInArrow(read, RECORDS)
