"""Archives: exact round trips, an independent reader, damage, and archives written by others."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from logmart.llm import warc
from logmart.llm.warc import read_archives, read_records, record, write_archives

LONG = "<p>äöü 漢字 \r\n\r\n</p>" * 50


def test_round_trip_of_a_table(spark, scratch, monkeypatch):
    rows = [(5, "http://a.example/x", LONG), (3, "http://a.example/y z\r\nWARC-Type: x", LONG), (9, None, LONG), (9, None, LONG), (1, "u", "short"),
            (2, "u", "short"), (4, "u", None), (6, "u", ""), (None, "u", LONG), (7, "u", "\u0000" * 3_000_000), (8, "u", "x" * 100), (10, "u", "x" * 100), (11, "u", "y" * 99), (12, "u", "y" * 99)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash")).repartition(3)
    found = read_archives(write_archives(pages, f"{scratch}/archives")).collect()
    assert all(r.intact for r in found)
    first = {LONG: 3, "x" * 100: 8}
    expected = []
    for page_id, url, html in rows:
        data = (html or "").encode()
        refers_to = first.get(html) if first.get(html) != page_id else None
        expected.append((f"urn:page:{page_id}", None if refers_to is None else f"urn:page:{refers_to}", "response" if refers_to is None else "revisit",
                         len(data), hashlib.sha256(data).hexdigest(), data if refers_to is None else None))
    got = [(r.record_id, r.refers_to, r.type, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {r.uri for r in found} == {"http://a.example/x", "http://a.example/y%20z%0D%0AWARC-Type:%20x", None, "u"}
    assert read_archives(write_archives(pages.limit(0), f"{scratch}/none")).count() == 0


def test_each_record_is_a_gzip_member_at_its_offset():
    parts = [record(i, "u", bytes([i]) * i * 1_000, None, "2024-03-01T00:00:00Z") for i in range(5)]
    data = b"".join(parts)
    found = list(read_records(io.BytesIO(data)))
    assert [r["offset"] for r in found] == [sum(map(len, parts[:i])) for i in range(5)]
    for r, part in zip(found, parts):
        text = gzip.decompress(data[r["offset"]:r["offset"] + len(part)])
        head, block = text.split(b"\r\n\r\n", 1)
        length = int([x for x in head.split(b"\r\n") if x.startswith(b"Content-Length")][0].split()[1])
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: response") and block[length:] == b"\r\n\r\n" and block[:length].endswith(r["payload"])


def test_damage_is_found():
    good = record(1, "u", b"a" * 500, None, "2024-03-01T00:00:00Z")
    changed = gzip.compress(gzip.decompress(good).replace(b"aaa", b"aba", 1))  # deliberately altered
    assert [r["intact"] for r in read_records(io.BytesIO(good + changed + good))] == [True, False, True]
    short = gzip.compress(gzip.decompress(good)[:-100])  # deliberately cut
    assert [r["intact"] for r in read_records(io.BytesIO(short + good))] == [False, True]
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(good + good[:-20])))


def test_archives_of_other_writers():
    body = b"some text"
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    text = (f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Type: text/plain\r\nContent-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    found = list(read_records(io.BytesIO(gzip.compress(info) + gzip.compress(text))))
    assert [(r["type"], r["payload"], r["intact"]) for r in found] == [("warcinfo", b"", True), ("resource", body, True)]
    assert found[1]["payload_digest"] == hashlib.sha1(body).hexdigest()


def test_files_are_cut_by_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2_000)
    pages = spark.range(60).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.col("id").cast("string").alias("html")).coalesce(1)
    files = write_archives(pages, f"{scratch}/archives")
    assert files.count() > 5
    assert sorted(r.record_id for r in read_archives(files, keep_payload=False).collect()) == sorted(f"urn:page:{i}" for i in range(60))
