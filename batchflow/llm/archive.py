"""Web archives: ARC records converted to WARC, and WARC files read back.

An ARC record is a header line, whose fields depend on the version, and a
content block of the length that the line declares.  Version 1 has URL, IP
address, date, content type and length; version 2 puts result code, checksum,
location, offset and file name before the length.  The converter reads both
and makes what WARC asks for and ARC lacks: record identifiers, ISO dates,
record types and payload digests.  A payload that an earlier record already
holds becomes a ``revisit`` without content.

Spark's text writer makes the files: its line separator is the end of a WARC
record.  So they commit, retry and compress like any other Spark output.  A
task starts a new file after every ``FILE_BYTES``; the reader takes one record
at a time, also from archives that compress each record by itself.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a header line before the length, by version.
ARC_FIELDS = {1: ("url", "ip", "date", "mime"),
              2: ("url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename")}
RECORD_END = "\r\n\r\n"
#: A file holds so many bytes before compression, at most, and the record that reaches the limit.
FILE_BYTES = 64 << 20
#: The reader passes payloads on once it holds so many bytes of them.
BATCH_BYTES = 4 << 20


def parse_arc(record: bytes, version: int) -> tuple[dict[str, str], bytes]:
    """Header fields and content block of one ARC record; what follows the declared length is ignored."""
    line, _, rest = record.partition(b"\n")
    names = ARC_FIELDS[version]
    values = line.decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(names))
    if len(values) != len(names) + 1 or not values[-1].isdigit() or int(values[-1]) > len(rest):
        raise ValueError(f"not an ARC record of version {version}: {line[:80]!r}")
    return dict(zip(names, values, strict=False)), rest[:int(values[-1])]


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head (with its empty line) and payload; blocks of other protocols are all payload."""
    head, end, body = block.partition(b"\r\n\r\n")
    return (head + end, body) if block.startswith(b"HTTP/") and end else (b"", block)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(record_id: int | None) -> str:
    """A record's identifier: a UUID that holds its number (all bits set: none)."""
    h = "f" * 32 if record_id is None else f"{record_id & (1 << 64) - 1:032x}"
    return f"<urn:uuid:{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}>"


def record_number(uri: str) -> int | None:
    n = int(uri[len("<urn:uuid:"):-1].replace("-", ""), 16)
    if n >> 64:
        return None
    return n - (1 << 64) if n >> 63 else n


def to_warc(record_id: int, arc: bytes, version: int, refers_to: int | None) -> bytes:
    """One WARC record, without the two line ends that close it."""
    fields, block = parse_arc(arc, version)
    head, payload = split_http(block)
    d = fields["date"].ljust(14, "0")
    kind = "revisit" if refers_to is not None else "response"
    content = head if refers_to is not None else block
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_uri(record_id)}",
             f"WARC-Date: {d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
             f"WARC-Target-URI: {fields['url']}", f"WARC-IP-Address: {fields['ip']}",
             "Content-Type: " + ("application/http;msgtype=response" if head else fields["mime"]),
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"WARC-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_uri(refers_to)}"]
    return "\r\n".join([*lines, f"Content-Length: {len(content)}", "", ""]).encode() + content


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content block of each record, by declared lengths."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:80]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip(" \t")
        size = int(fields["Content-Length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {fields.get('WARC-Record-ID')} ends after {len(block)} of {size} bytes")
        yield fields, block
        stream.read(len(RECORD_END))


def write_warc(arcs: DataFrame, out: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Writes gzipped WARC files from ``record_id bigint, version int, arc binary``.

    They lie in folders ``part=<n>``, which hold the n-th file of every task.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is a response and those with larger ids revisit it;
    records that share the smallest id are all responses.  NULL records are
    errors.  Only payloads that occur twice reach the join.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [split_http(parse_arc(a, v)[1])[1] for a, v in zip(
                batch.column("arc").to_pylist(), batch.column("version").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("record_id"), pa.array([payload_digest(p) for p in payloads], pa.string()),
                pa.array([len(p) for p in payloads], pa.int64()), batch.column("arc_hash")],
                ["record_id", "digest", "size", "arc_hash"])

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = written = 0
        for batch in batches:
            warcs, parts = [], []
            for r in batch.to_pylist():
                warcs.append(to_warc(r["record_id"], r["arc"], r["version"], r["refers_to"]))
                parts.append(part)
                written += len(warcs[-1])
                if written >= file_bytes:
                    part, written = part + 1, 0
            yield pa.RecordBatch.from_arrays([pa.array(warcs, pa.binary()), pa.array(parts, pa.int32())], ["warc", "part"])

    arcs = arcs.select("record_id", "version", "arc", F.xxhash64("arc").alias("arc_hash"))
    sizes = arcs.mapInArrow(measured, "record_id bigint, digest string, size bigint, arc_hash bigint").where(
        F.col("size") >= min_revisit_bytes)
    first = sizes.groupBy("digest").agg(F.min("record_id").alias("refers_to"), F.max("record_id").alias("_last")).where(
        F.col("_last") > F.col("refers_to")).drop("_last")
    revisits = sizes.join(first, "digest").where(F.col("record_id") > F.col("refers_to")).select(
        "record_id", "arc_hash", "refers_to").distinct()
    records = arcs.join(revisits, ["record_id", "arc_hash"], "left").mapInArrow(converted, "warc binary, part int")
    records.select(F.col("warc").cast("string").alias("value"), "part").write.partitionBy("part").option(
        "lineSep", RECORD_END).option("compression", "gzip").text(out)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, record_type, url, date, payload, payload_bytes, payload_digest, refers_to`` of all records.

    Size and digest of a response are taken from its payload; a revisit has no
    payload and keeps those that its header states.
    """
    def row(fields: dict[str, str], block: bytes) -> dict:
        revisit = fields["WARC-Type"] == "revisit"
        payload = None if revisit else split_http(block)[1]
        return {"record_id": record_number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
                "url": fields["WARC-Target-URI"], "date": fields["WARC-Date"], "payload": payload,
                "payload_bytes": int(fields["WARC-Payload-Length"]) if revisit else len(payload),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                "refers_to": record_number(fields["WARC-Refers-To"]) if revisit else None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data, rows, held = content.as_py(), [], 0
                stream = io.BytesIO(data)
                for fields, block in parse_warc(gzip.GzipFile(fileobj=stream) if data[:2] == b"\x1f\x8b" else stream):
                    rows.append(row(fields, block))
                    held += len(block) + 500  # its header fields, about
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "record_id bigint, record_type string, url string, date string, payload binary, payload_bytes bigint, "
             "payload_digest string, refers_to bigint")


SCHEMA = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()),
                    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("refers_to", pa.int64())])
