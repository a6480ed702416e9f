"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file starts with a version block, whose version decides the fields of
all later header lines; every record's length is declared in its header. The
matching WARC record gets a stable identifier, an ISO timestamp, a type and
SHA-1 digests. Records whose payload another record holds become revisits.

Archives are read whole, one at a time in a task, as the formats can't be
split once compressed; writers keep them to a task's share of the data.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

#: What follows the URL in a header line, by version of the archive.
ARC_FIELDS = {
    b"1": ("ip", "date", "content_type", "length"),
    b"2": ("ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
END_OF_RECORD = "\r\n\r\n"
#: Bytes of records handed on at a time.
STEP_BYTES = 4 << 20

_HEAD = [("record_id", StringType()), ("url", StringType()), ("ip", StringType()), ("date", StringType())]
_BODY = [("content_type", StringType()), ("http_header", BinaryType()), ("payload", BinaryType())]
_FACTS = [("payload_digest", StringType()), ("payload_bytes", LongType())]
ARC_RECORD = StructType([StructField(*field) for field in _HEAD + _BODY + _FACTS])
WARC_RECORD = StructType(
    [StructField(*field) for field in [("record_type", StringType()), *_HEAD, ("refers_to", StringType()), *_BODY, *_FACTS]]
)


def digest(content: bytes) -> str:
    """Base32 SHA-1, as WARC files state it."""
    return b32encode(sha1(content).digest()).decode()


def iso_time(date: str) -> str:
    """An ARC date of 4 to 14 digits as an ISO timestamp; missing parts are the earliest."""
    digits = re.sub(r"\D", "", date)[:14]
    digits += "00000101000000"[len(digits) :]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with the empty line that ends it, and payload; content without a header is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [content.find(mark) + len(mark) for mark in (b"\r\n\r\n", b"\n\n") if mark in content]
    return (content[: min(ends)], content[min(ends) :]) if ends else (content, b"")


def parse_arc(archive: bytes) -> Iterator[tuple]:
    """Records of an ARC archive as rows of ``ARC_RECORD``; the version block is none of them."""
    fields, at = None, 0
    while at < len(archive):
        line_end = archive.find(b"\n", at)
        line = archive[at : line_end if line_end >= 0 else len(archive)]
        if not line.strip():
            at += len(line) + 1
            continue
        # Fields are counted from the right: old crawlers left spaces in URLs, and the length always comes last.
        names = fields or ARC_FIELDS[b"1"]
        url, *values = line.rstrip(b"\r").rsplit(b" ", len(names))
        if len(values) != len(names):
            raise ValueError(f"no ARC header line at byte {at}: {line[:80]!r}")
        header = dict(zip(names, values))
        start = line_end + 1
        content = archive[start : start + int(header["length"])]
        if len(content) != int(header["length"]):
            raise ValueError(f"the record at byte {at} is cut off")
        if fields is None:
            version = content.split(b" ", 1)[0]
            if not line.startswith(b"filedesc:") or version not in ARC_FIELDS:
                raise ValueError("an ARC archive starts with a version block of version 1 or 2")
            fields = ARC_FIELDS[version]
        else:
            http, payload = _split_http(content)
            text = {name: value.decode("utf-8", "replace") for name, value in header.items()}
            name = f"{text['date']} {digest(content)} {url.decode('utf-8', 'replace')}"
            record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
            facts = (digest(payload), len(payload))
            yield record_id, url.decode("utf-8", "replace"), text["ip"], iso_time(text["date"]), text["content_type"], http, payload, *facts
        at = start + len(content)


def parse_warc(archive: bytes) -> Iterator[tuple]:
    """Records of a WARC archive as rows of ``WARC_RECORD``.

    The digest and length of a revisit are those of its own, empty payload
    unless its header states the digest of the payload it stands for.
    """
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        start = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at:start].decode("utf-8", "replace").split("\r\n")[1:]
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}
        end = start + int(header["content-length"])
        if end > len(archive):
            raise ValueError(f"the record at byte {at} is cut off")
        http, payload = _split_http(archive[start:end])
        stated = header.get("warc-payload-digest", "").removeprefix("sha1:")
        yield (
            header["warc-type"],
            header["warc-record-id"],
            header.get("warc-target-uri"),
            header.get("warc-ip-address"),
            header["warc-date"],
            header.get("warc-refers-to"),
            header.get("content-type"),
            http,
            payload,
            stated if header["warc-type"] == "revisit" and stated else digest(payload),
            len(payload),
        )
        at = end


def _read_archives(spark: SparkSession, path: str, parse: Callable, schema: StructType) -> DataFrame:
    names = schema.names
    payload = names.index("payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)

        def rows(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*held), arrow)], names=names)

        for batch in batches:
            for number in range(batch.num_rows):
                content = batch.column(0)[number].as_py()
                held, size = [], 0
                for record in parse(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content):
                    held.append(record)
                    size += len(record[payload])
                    if size > STEP_BYTES:
                        yield rows(held)
                        held, size = [], 0
                if held:
                    yield rows(held)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC archives under ``path``, plain or gzipped."""
    return _read_archives(spark, path, parse_arc, ARC_RECORD)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC archives under ``path``, plain or gzipped."""
    return _read_archives(spark, path, parse_warc, WARC_RECORD)


def mark_revisits(records: DataFrame, last_by: Column, min_bytes: int = 0) -> DataFrame:
    """Append ``refers_to``: for repeated payloads, the record that keeps it.

    Of the records with equal payloads of at least ``min_bytes``, the one with
    the largest ``last_by`` keeps it (ties: the largest identifier) and refers
    to none, like all records with smaller payloads.
    """
    copies = records.where(F.col("payload_bytes") >= min_bytes)
    order = F.struct(last_by.alias("by"), F.col("record_id").alias("record_id"))
    kept = copies.groupBy("payload_digest").agg(F.max(order)["record_id"].alias("kept"), F.count(F.lit(1)).alias("copies"))
    kept = kept.where("copies > 1").drop("copies")
    other = (F.col("kept") != F.col("record_id")) & (F.col("payload_bytes") >= min_bytes)
    return records.join(kept, "payload_digest", "left").withColumn("refers_to", F.when(other, F.col("kept"))).drop("kept")


def _warc_record(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    http = row["http_header"]
    block = http if revisit else http + row["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response" if http else "resource",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": row["refers_to"],
        "Content-Type": "application/http; msgtype=response" if http else row["content_type"],
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block


def write_warc(records: DataFrame, path: str) -> None:
    """Write records with ``refers_to`` as gzipped WARC archives, one for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found = [_warc_record(row) for row in batch.slice(start, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["record"])

    wanted = records.select([name for name in WARC_RECORD.names if name != "record_type"])
    lines = wanted.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value"))
    # The text writer puts the end of a record after each row and commits archives like any other output.
    options = {"lineSep": END_OF_RECORD, "compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    lines.write.options(**options).text(path)
