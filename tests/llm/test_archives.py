"""Archives against plain computations; all pages are made up for the test."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import io
import os

import pytest

from batchflow.llm import archive
from batchflow.workspace import run_dir

ARCS = "record_id bigint, version int, arc binary, extra string"


def arc(body: bytes) -> bytearray:
    return bytearray(b"http://x.org/ 192.0.2.1 20250301120000 text/html %d\n%s" % (len(body), body))


def test_records_equal_a_plain_computation_in_bounded_files(spark):
    bodies = [b"", b"", b"WARC/1.1\r\n\r\n", "é漢\n".encode(), b"x" * 300_000] + [b"page %d " % (i % 40) * 200 for i in range(300)]
    pages = list(enumerate(bodies))[::-1]
    out = run_dir(spark, "warc")
    archive.write_warc(spark.createDataFrame([(i, 1, arc(b), "") for i, b in pages], ARCS), out, file_bytes=100_000)

    first: dict[bytes, int] = {}
    for i, b in enumerate(bodies):
        first.setdefault(b, i)
    expected = {i: (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(),
                    *(("response", None, b) if first[b] == i else ("revisit", first[b], None))) for i, b in enumerate(bodies)}
    columns = ["payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    rows = archive.read_warc(spark, out).collect()
    assert len(rows) == len(bodies) and {r["record_id"]: tuple(r[c] for c in columns) for r in rows} == expected

    sizes = [len(gzip.open(f).read()) for f in glob.glob(os.path.join(out.removeprefix("file:"), "part=*", "*.gz"))]
    assert len(sizes) > 1 and sum(s > 100_000 + 4_000 for s in sizes) <= 1  # only the file that ends with the long page


def test_each_record_may_be_compressed_by_itself(spark):
    records = [archive.to_warc(i, bytes(arc(b"text %d" % i)), 1, None) + b"\r\n\r\n" for i in range(5)]
    folder = run_dir(spark, "members").removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/pages.warc.gz", "wb") as f:
        f.write(b"".join(gzip.compress(r) for r in records))
    with open(f"{folder}/plain.warc", "wb") as f:
        f.write(records[0])
    assert sorted(r["payload"] for r in archive.read_warc(spark, folder).collect()) == sorted(
        [b"text 0", *(b"text %d" % i for i in range(5))])


def test_damaged_archives_are_errors():
    whole = archive.to_warc(1, bytes(arc(b"some text")), 1, None)
    for damaged in (whole[:-3], b"no record" + whole):
        with pytest.raises(ValueError):
            list(archive.parse_warc(io.BytesIO(damaged)))


def test_no_pages(spark):
    out = run_dir(spark, "warc")
    archive.write_warc(spark.createDataFrame([], ARCS), out)
    assert archive.read_warc(spark, out).count() == 0
