"""WARC archives of web pages with dictionary compression.

An archive file starts with a skippable Zstandard frame that holds a dictionary
built from the file's own records. Every record follows as a frame of its own,
compressed with that dictionary, so a reader can start at any record and small
records still compress well. Of pages with equal large payloads one is stored
as a response; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.session import job_folder

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that WARC readers take for a dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
RECORD_URI = "urn:page:"


def _record(page: dict, written: str) -> bytes:
    """One WARC record with its HTTP block; a revisit keeps the HTTP headers and leaves out the payload."""
    payload = (page["payload"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    refers_to = page["refers_to"]
    revisit = refers_to is not None
    block = http if revisit else http + payload
    url = "".join((page["url"] or "about:blank").split())
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{RECORD_URI}{page['record']}>"),
            ("WARC-Date", written), ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if revisit:
        head += [("WARC-Refers-To", f"<{RECORD_URI}{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """Dictionary from records spread over the file; the records' own text where there are too few to train on."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    sample = [r[:SAMPLE_BYTES // 16] for r in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(sample)[-DICTIONARY_BYTES:]


def _archive(records: list[bytes], level: int) -> bytes:
    content = _dictionary(records)
    shared = zstandard.ZstdCompressionDict(content)
    coder = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=True)
    return struct.pack("<II", DICTIONARY_FRAME, len(content)) + content + b"".join(map(coder.compress, records))


def records_of(archive: bytes):
    """The records of an archive file, in order."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    coder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:8 + size]))
    rest = memoryview(archive)[8 + size:]
    while len(rest):
        frame = coder.decompressobj()
        yield frame.decompress(rest)
        rest = rest[len(rest) - len(frame.unused_data):]


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.decode().rsplit("Content-Length: ", 1)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    page, refers_to = [x and x.strip("<>").removeprefix(RECORD_URI) for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To"))]
    return page, fields["WARC-Target-URI"], length, digest, fields["WARC-Type"], refers_to, None if revisit else payload


def with_first_copy(pages: DataFrame, key: str, payload: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: for repeated payloads of ``min_bytes`` or more, the largest key that holds the same one.

    Only digests are grouped. Payloads that occur once, small ones and the one referred to get null.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    digest = F.when(F.octet_length(text) >= min_bytes, F.sha1(text))
    repeated = (pages.select(digest.alias("digest"), F.col(key).alias("id")).where("digest is not null")
                .groupBy("digest").agg(F.max("id").alias("_first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    folder = job_folder(pages.sparkSession, "repeated-payloads")
    repeated.write.parquet(folder)
    repeated = pages.sparkSession.read.parquet(folder).withColumnRenamed("digest", "_digest")
    joined = pages.join(repeated, digest == F.col("_digest"), "left")
    return joined.withColumn("refers_to", F.when(~F.col(key).eqNullSafe(F.col("_first")), F.col("_first"))).drop("_digest", "_first")


def write_archives(pages: DataFrame, out: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   max_bytes: int = 32 << 20, level: int = 9) -> DataFrame:
    """Write one record per page to archives under ``out``; returns their ``path``, ``records`` and ``bytes``.

    A null payload counts as empty and a null address as ``about:blank``. A file
    takes records until they reach ``max_bytes`` uncompressed. Each attempt of a
    task writes files of its own, and only those of successful attempts are
    listed, so a lost executor leaves no half or double archive in the list.
    ``out`` is an address that every executor can reach.
    """
    rows = with_first_copy(pages.select(F.col(key).alias("record"), F.col(url).alias("url"), F.col(payload).alias("payload")),
                           "record", "payload").select(
        F.col("record").cast("string"), "url", "payload", F.col("refers_to").cast("string"))

    def write(batches):
        store, folder = fs.FileSystem.from_uri(out)
        store.create_dir(folder, recursive=True)
        held, size = [], 0

        def flush() -> pd.DataFrame:
            name, data = f"{uuid.uuid4().hex}.warc.zst", _archive(held, level)
            with store.open_output_stream(f"{folder}/{name}") as file:
                file.write(data)
            return pd.DataFrame([(f"{out}/{name}", len(held), len(data))], columns=["path", "records", "bytes"])

        for batch in batches:
            written = pd.Timestamp.now(tz="UTC").strftime("%Y-%m-%dT%H:%M:%SZ")
            for page in batch.astype(object).where(batch.notna(), None).to_dict("records"):
                held.append(_record(page, written))
                size += len(held[-1])
                if size >= max_bytes:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    listing = job_folder(pages.sparkSession, "archive-list")
    rows.mapInPandas(write, "path string, records long, bytes long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """The records of the listed archives: key, address, payload with its length and digest, type and reference."""
    def read(batches):
        for batch in batches:
            for path in batch["path"]:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name) as file:
                    data = file.read()
                rows, size = [], 0
                for record in records_of(data):
                    rows.append(_parsed(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = ["record", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    tasks = archives.select("path").repartition(spark.sparkContext.defaultParallelism * 2, "path")
    return tasks.mapInPandas(read, "record string, url string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to string, payload binary")

