"""Converting legacy ARC web archives to WARC, and reading WARC archives back.

An ARC archive opens with a version block that lists the fields of its header
lines: version 1 has five, version 2 ten.  Each record is such a line and as many
bytes as its last field declares.  The conversion gives every record what WARC
asks for and ARC lacks: an identifier, a UTC timestamp, a record type and digests.
Of records with equal payloads only the latest keeps its payload; the others
become `revisit` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are kept in every record.
LEAST_REVISIT_BYTES = 1000
#: Size that a WARC archive is closed at; a larger record has an archive of its own.
ARCHIVE_BYTES = 32 << 20
#: Ways that the records of one payload are spread over, when they look up its latest record.
SPREAD = 32
RECORD_END = b"\r\n\r\n"

_LIGHT = "record_id string, uri string, ip string, date string, type string, digest string, payload_bytes bigint"
_RECORDS = f"{_LIGHT}, head binary, payload binary"
_WARC = (
    "record_id string, record_type string, uri string, date timestamp, payload_bytes bigint, payload_digest string, "
    "refers_to string, refers_to_date timestamp, payload binary"
)


def unpacked(content: bytes) -> bytes:
    """The bytes of an archive, which may be plain or one or more gzip members."""
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(wbits=31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts) if parts else content


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC archive, in order; `ValueError` where a header line doesn't fit its version."""
    data = unpacked(content)
    at, fields = 0, 5
    while at < len(data):
        if data[at : at + 1] == b"\n":  # between records
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)]
        # A URL may hold spaces, so the fields are counted from the right.
        parts = line.rsplit(b" ", fields - 1)
        if len(parts) < 5 or not parts[-1].strip().isdigit():
            raise ValueError(f"{name}: no record header of this version at byte {at}")
        begin, length = end + 1, int(parts[-1])
        block = data[begin : begin + length]
        if end < 0 or len(block) < length:
            raise ValueError(f"{name}: the record at byte {at} is cut off")
        if line.startswith(b"filedesc://"):
            fields = len(block.split(b"\n")[1].split(b" "))
        else:
            yield _synthesised(name, at, *(p.decode(errors="replace") for p in parts[:4]), block)
        at = begin + length


def _synthesised(name: str, at: int, uri: str, ip: str, date: str, mime: str, block: bytes) -> dict:
    head, payload, kind = b"", block, "resource"
    if block.startswith(b"HTTP/"):
        kind = "response"
        cut = block.find(b"\r\n\r\n")
        head, payload = (block[: cut + 4], block[cut + 4 :]) if cut >= 0 else (block, b"")
    return {
        "record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{at}")),
        "uri": uri,
        "ip": ip,
        "date": datetime.strptime(date, "%Y%m%d%H%M%S").isoformat() + "Z",
        "type": kind,
        "digest": hashlib.sha1(payload).hexdigest(),
        "payload_bytes": len(payload),
        "head": head or mime.encode(),
        "payload": payload,
    }


def _table(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def _parsed(archives: DataFrame, payloads: bool) -> DataFrame:
    """One row per record; without `payloads`, only what fits in a few dozen bytes."""
    names = ["record_id", "uri", "ip", "date", "type", "digest"]
    schema = pa.schema([*((n, pa.string()) for n in names), ("payload_bytes", pa.int64())])
    if payloads:
        schema = schema.append(pa.field("head", pa.binary())).append(pa.field("payload", pa.binary()))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for record in arc_records(name.as_py(), content.as_py() or b""):
                    rows.append({f: record[f] for f in schema.names})
                    size += record["payload_bytes"] if payloads else 0
                    if len(rows) == 5_000 or size > ARCHIVE_BYTES // 2:
                        yield _table(rows, schema)
                        rows, size = [], 0
                yield _table(rows, schema)

    return archives.select("path", "content").mapInArrow(parse, _RECORDS if payloads else _LIGHT)


def _warc_record(r: dict) -> bytes:
    response = r["type"] == "response"
    revisit = r["original_id"] is not None
    body = b"" if revisit else r["payload"]
    block = (r["head"] if response else b"") + body
    mime = "application/http; msgtype=response" if response else r["head"].decode(errors="replace")
    base32 = lambda digest: base64.b32encode(digest).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else r['type']}",
        f"WARC-Record-ID: <urn:uuid:{r['record_id']}>",
        f"WARC-Date: {r['date']}",
        f"WARC-Target-URI: {r['uri']}",
        f"WARC-IP-Address: {r['ip']}",
        f"WARC-Payload-Digest: sha1:{base32(bytes.fromhex(r['digest']))}",
        f"WARC-Block-Digest: sha1:{base32(hashlib.sha1(block).digest())}",
        f"WARC-Payload-Length: {r['payload_bytes']}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:uuid:{r['original_id']}>",
            f"WARC-Refers-To-Date: {r['original_date']}",
        ]
    lines += [f"Content-Type: {mime}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + RECORD_END + block


def _as_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, size = [], 0
    for batch in batches:
        for row in range(batch.num_rows):
            records.append(_warc_record({n: batch.column(n)[row].as_py() for n in batch.schema.names}))
            size += len(records[-1])
            if size >= ARCHIVE_BYTES:
                yield pa.record_batch({"content": pa.array([RECORD_END.join(records)], pa.binary())})
                records, size = [], 0
    if records:
        yield pa.record_batch({"content": pa.array([RECORD_END.join(records)], pa.binary())})


def convert_arc(archives: DataFrame, path: str) -> None:
    """Write the records of ARC archives (`path`, `content`) as gzip WARC archives to the new folder `path`.

    `archives` has the columns that Spark's `binaryFile` reader gives; others
    are ignored, and NULL or empty content has no records.  Among records with
    equal payloads of at least `LEAST_REVISIT_BYTES`, the one with the latest
    date (then the largest identifier) is kept in full.
    """
    latest = (
        _parsed(archives, payloads=False)
        .where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max(F.struct("date", "record_id")).alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(
            F.col("digest").alias("of"),
            F.col("original.record_id").alias("original_id"),
            F.col("original.date").alias("original_date"),
            F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"),
        )
    )
    records = _parsed(archives, payloads=True)
    part = F.pmod(F.xxhash64("record_id"), F.lit(SPREAD)).cast("int")
    revisits = F.col("original_id") != F.col("record_id")
    (
        records.join(latest, (F.col("of") == F.col("digest")) & (F.col("part") == part), "left")
        .select(
            *records.columns,
            F.when(revisits, F.col("original_id")).alias("original_id"),
            F.when(revisits, F.col("original_date")).alias("original_date"),
        )
        .mapInArrow(_as_archives, "content binary")
        # One row is one archive; the separator ends its last record.
        .select(F.col("content").cast("string"))
        .write.option("lineSep", RECORD_END.decode())
        .option("maxRecordsPerFile", 1)
        .option("compression", "gzip")
        .text(path)
    )


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode(errors="replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC archive, in order, found by their declared lengths."""
    data = unpacked(content)
    at = 0
    when = lambda text: datetime.fromisoformat(text) if text else None
    bare = lambda text: text.removeprefix("<urn:uuid:").removesuffix(">") if text else None
    while (end := data.find(RECORD_END, at)) >= 0:
        h = _headers(data[at:end])
        block = data[end + 4 : end + 4 + int(h["content-length"])]
        at = end + 4 + len(block) + len(RECORD_END)
        if h["warc-type"] == "revisit":
            payload = None
        elif h.get("content-type", "").startswith("application/http"):
            payload = block[block.find(b"\r\n\r\n") + 4 :]
        else:
            payload = block
        digest = h.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {
            "record_id": bare(h["warc-record-id"]),
            "record_type": h["warc-type"],
            "uri": h.get("warc-target-uri"),
            "date": when(h["warc-date"]),
            "payload_bytes": int(h.get("warc-payload-length", 0)) if payload is None else len(payload),
            "payload_digest": base64.b32decode(digest).hex() if payload is None else hashlib.sha1(payload).hexdigest(),
            "refers_to": bare(h.get("warc-refers-to")),
            "refers_to_date": when(h.get("warc-refers-to-date")),
            "payload": payload,
        }


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC archives in a folder.

    Digest (hex SHA-1) and length describe the full payload; for records that
    hold it they are computed from it, for revisits they are the declared ones.
    `payload` is NULL for revisits, and for all records without `payloads`.
    """
    text, utc = pa.string(), pa.timestamp("us", "UTC")
    kinds = [text, text, text, utc, pa.int64(), text, text, utc, pa.binary()]
    schema = pa.schema([(c.split()[0], k) for c, k in zip(_WARC.split(", "), kinds)])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in warc_records(content.as_py()):
                    rows.append(record if payloads else record | {"payload": None})
                    size += record["payload_bytes"] if payloads else 0
                    if len(rows) == 5_000 or size > ARCHIVE_BYTES // 2:
                        yield _table(rows, schema)
                        rows, size = [], 0
                yield _table(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _WARC)
