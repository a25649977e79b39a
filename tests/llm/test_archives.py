"""ARC archives converted to WARC and read back."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from sightline.llm.archives import arc_records, convert_arc, read_warc

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
LONG = b"<p>same page</p>" * 100


def _arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """A made-up archive of (URL, date, block) records."""
    block = f"{version} 0 test\n{V1 if version == 1 else V2}\n"
    out = f"filedesc://t.arc 0.0.0.0 20000101000000 text/plain {len(block)}\n{block}\n".encode()
    extra = "" if version == 1 else "200 - - 0 t.arc "
    for url, date, content in records:
        out += f"{url} 10.0.0.1 {date} text/html {extra}{len(content)}\n".encode() + content + b"\n"
    return out


def _http(payload: bytes) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload


def test_both_versions_survive_the_conversion(spark, tmp_path):
    first = _arc(1, [
        ("http://a/x y", "20010203040506", _http(LONG)),
        ("http://a/short", "20010203040507", _http(b"short")),
        ("http://a/short2", "20010203040508", _http(b"short")),
        ("dns:a", "20010203040509", b"no http\r\n\r\nhere"),
    ])
    second = _arc(2, [("http://b/late", "20200101000000", _http(LONG)), ("http://b/none", "20200101000001", _http(b""))])
    rows = [("1.arc", first, 1), ("2.arc.gz", gzip.compress(second), 2), ("3.arc", None, 3), ("4.arc", b"", 4)]
    out = str(tmp_path / "warc")
    convert_arc(spark.createDataFrame(rows, "path string, content binary, digest int"), out)
    got = {r["uri"]: r for r in read_warc(spark, out).collect()}
    assert len(got) == 6
    late, early = got["http://b/late"], got["http://a/x y"]
    assert late["record_type"] == "response" and bytes(late["payload"]) == LONG
    assert early["record_type"] == "revisit" and early["payload"] is None
    assert early["refers_to"] == late["record_id"] and early["refers_to_date"] == late["date"]
    assert early["payload_digest"] == late["payload_digest"] == hashlib.sha1(LONG).hexdigest()
    assert early["payload_bytes"] == late["payload_bytes"] == len(LONG)
    assert [got[f"http://a/short{k}"]["record_type"] for k in ("", "2")] == ["response"] * 2
    assert got["dns:a"]["record_type"] == "resource" and bytes(got["dns:a"]["payload"]) == b"no http\r\n\r\nhere"
    assert got["http://b/none"]["payload_bytes"] == 0
    assert {r["payload_digest"] for r in read_warc(spark, out, payloads=False).collect()} == {
        r["payload_digest"] for r in got.values()
    }


@pytest.mark.parametrize("damage", [lambda a: a[:-5], lambda a: a.replace(b" 10.0.0.1", b""), lambda a: a + b"junk"])
def test_damaged_archives_are_errors(damage):
    # Deliberately damaged for the test.
    archive = damage(_arc(1, [("http://a/", "20010203040506", _http(b"page"))]))
    with pytest.raises(ValueError):
        list(arc_records("t.arc", archive))
