"""Converts legacy ARC web archives to WARC files.

An ARC file begins with a version block that says which fields its record
headers have (version 1: URL, IP address, date, content type, length; version 2
adds result code, checksum, location, offset and file name). Each record is a
header line and as many bytes as it declares. The converter gives every record
an identifier, a timestamp, a type and digests as a WARC writer would have.

Payloads that occur again are stored once: the latest capture is the response,
earlier ones of at least ``REVISIT_BYTES`` become revisits that refer to it.
Only record positions and digests are compared; the payloads move only if
Spark has to join many revisits to them.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.binary_files import read_files, write_records
from starloom.session import materialize

#: Smaller payloads are stored again, as a revisit would save nothing.
REVISIT_BYTES = 1000
#: Fields of a record header by ARC version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
RECORD = "archive string, position long, url string, ip string, date string, type string, content binary"
END = b"\r\n\r\n"


class ArcRecord(NamedTuple):
    position: int
    url: str
    ip: str
    date: str
    type: str
    content: bytes


def unzip(data: bytes) -> bytes:
    """Contents of a gzip file of one or more members; other bytes as they are."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) if out else data


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file, version block first, at position 0. A file cut short ends at its last whole record."""
    at, fields, begun = 0, (), False
    while True:
        while data[at:at + 1] in (b"\n", b"\r"):
            at += 1
        stop = data.find(b"\n", at)
        if stop < 0:
            return
        line = data[at:stop].rstrip(b"\r")
        if not fields:
            version = data[stop + 1:data.find(b" ", stop)]
            if not line.startswith(b"filedesc:") or version not in ARC_FIELDS:
                raise ValueError("an ARC file begins with a version block of version 1 or 2")
            fields, names = ARC_FIELDS[version], ARC_FIELDS[b"1"]
        else:
            names = fields
        # The URL may hold spaces, the other fields do not.
        values = dict(zip(names, line.rsplit(b" ", len(names) - 1)))
        length = int(values["length"])
        content = data[stop + 1:stop + 1 + length]
        if len(content) < length:
            return
        text = {k: values[k].decode("utf-8", "replace") for k in ("url", "ip", "date", "type")}
        yield ArcRecord(at if begun else 0, **text, content=content)
        begun = True
        at = stop + 1 + length


def payload_start(content: bytes) -> int:
    """Where the payload begins: after the HTTP header, if there is one."""
    return content.find(END) + 4 if content.startswith(b"HTTP/") and END in content else 0


def record_id(archive: str, position: int) -> str:
    """The same identifier whenever the same archive is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}')}>"


def timestamp(date: str) -> str:
    """ARC dates have 14 digits, sometimes fewer; missing ones take their lowest value."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(archive: str, position: int, url: str, ip: str, date: str, type_: str, content: bytes,
                refers_to: str | None) -> bytes:
    """A WARC record without its closing line breaks. ``refers_to`` makes it a revisit."""
    at = payload_start(content)
    kind = "warcinfo" if position == 0 else "revisit" if refers_to else "response"
    block = content[:at] if refers_to else content
    sha1 = lambda b: "sha1:" + hashlib.sha1(b).hexdigest()
    head = {
        "WARC-Type": kind, "WARC-Record-ID": record_id(archive, position), "WARC-Date": timestamp(date),
        "WARC-Target-URI": None if kind == "warcinfo" else url, "WARC-IP-Address": ip,
        "WARC-Payload-Digest": None if kind == "warcinfo" else sha1(content[at:]), "WARC-Block-Digest": sha1(block),
        "WARC-Refers-To": refers_to,
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
        "ARC-Record": f"{archive}#{position}",
        "Content-Type": "application/http;msgtype=response" if at else type_, "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.0", *(f"{k}: {v}" for k, v in head.items() if v)]
    return "\r\n".join(lines).encode() + END + block


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record."""
    at = 0
    while at < len(data):
        stop = data.index(END, at)
        fields = dict(line.split(": ", 1) for line in data[at:stop].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield fields, data[stop + 4:stop + 4 + size]
        at = stop + 4 + size + len(END)


def arc_records(archives: DataFrame) -> DataFrame:
    """Records of ARC files given as rows of ``path`` and ``content`` (plain or gzip)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(path.as_py(), *r) for path, data in zip(batch.column(0), batch.column(1))
                    for r in read_arc(unzip(data.as_py() or b""))]
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), [f.split()[0] for f in RECORD.split(", ")])

    return archives.select("path", "content").where(F.length("content") > 0).mapInArrow(run, RECORD)


def later_copies(records: DataFrame) -> DataFrame:
    """Records whose payload a later capture repeats: archive, position, and that capture's as ``latest``."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bodies = [c[payload_start(c):] for c in b.column("content").to_pylist()]
            keep = pa.array([len(x) >= REVISIT_BYTES for x in bodies])
            out = b.select(["archive", "position", "date"]).append_column("digest", pa.array([hashlib.sha1(x).digest() for x in bodies]))
            yield out.filter(keep)

    found = records.where("position > 0").select("archive", "position", "date", "content")
    found = materialize(found.mapInArrow(digests, "archive string, position long, date string, digest binary"), "arc_digests")
    capture = F.struct("date", "archive", "position")
    latest = found.groupBy("digest").agg(F.max(capture).alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return found.join(latest, "digest").where(capture != F.col("latest")).select("archive", "position", "latest")


def convert_archives(archives: DataFrame) -> str:
    """Writes the WARC form of ARC files (rows of path and content) and returns the folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            yield pa.record_batch({"value": [
                warc_record(*r[:-1], refers_to=r[-1] and record_id(r[-1]["archive"], r[-1]["position"])) for r in rows]})

    records = arc_records(archives)
    marked = records.join(later_copies(records), ["archive", "position"], "left")
    return write_records(marked.mapInArrow(run, "value binary"), "warc", END.decode(), "gzip")


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Captures in WARC files: archive and position they came from, record_type, payload_bytes and
    payload_digest (of the full payload, for revisits too), and ``response_archive`` that a revisit refers to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(1):
                rows = []
                for head, block in read_warc(unzip(data.as_py())):
                    if head["WARC-Type"] == "warcinfo":
                        continue
                    payload = block[payload_start(block):]
                    full = head["WARC-Type"] == "response"
                    rows.append((*head["ARC-Record"].rsplit("#", 1), head["WARC-Record-ID"], head["WARC-Type"],
                                 len(payload) if full else None, hashlib.sha1(payload).hexdigest() if full else None,
                                 head.get("WARC-Refers-To")))
                names = ["archive", "position", "id", "record_type", "payload_bytes", "payload_digest", "refers_to"]
                types = [pa.string()] * 4 + [pa.int64()] + [pa.string()] * 2
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    found = materialize(read_files(spark, path).mapInArrow(
        run, "archive string, position string, id string, record_type string, payload_bytes long, "
             "payload_digest string, refers_to string"), "warc_index")
    full = found.where(F.col("record_type") == "response").select(
        F.col("id").alias("refers_to"), F.col("archive").alias("response_archive"),
        F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest"))
    return (found.join(full, "refers_to", "left")
            .select("archive", F.col("position").cast("long").alias("position"), "record_type",
                    F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
                    F.coalesce("payload_digest", "_digest").alias("payload_digest"), "response_archive"))
