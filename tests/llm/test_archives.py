"""Web archives: what is written is read back, and unwanted payloads stay unread."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from cutover.llm import warc
from cutover.sources.scratch import new_folder

PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
    (7, "http://b.example/\nX: injected", "<p>same</p>"),
    (3, None, "é 😀 \r\n\r\n WARC/1.1\r\n\r\n"),
    (4, "http://b.example/4", None),
    (5, "http://b.example/5", ""),
    (6, "http://b.example/6", "long " * 200_000),
    (None, "http://b.example/7", "no id"),
]


@pytest.fixture(scope="module")
def folder(spark):
    pages = spark.createDataFrame([(*page, "x", "y") for page in PAGES], "page_id long, url string, html string, payload string, sha1 string")
    return warc.write_archives(pages)


def test_round_trip(spark, folder):
    rows = {row["record_id"]: row for row in warc.read_archives(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    original = {1: 7, 2: 7, 4: 5}
    for page_id, url, html in PAGES:
        row = rows[f"<urn:page:{'' if page_id is None else page_id}>"]
        data = (html or "").encode()
        assert row["payload_bytes"] == len(data)
        assert row["target_uri"] == (url and url.replace("\n", "%0A"))
        if page_id in original:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("revisit", f"<urn:page:{original[page_id]}>", b"")
        else:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, data)
    assert len({rows[f"<urn:page:{k}>"]["payload_digest"] for k in (1, 2, 7)}) == 1


def test_length_and_digest_are_those_of_the_stored_payload(spark, tmp_path):
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    whole = b"<p>whole page</p>"
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Payload-Digest": f"sha1:{digest(whole)}"}
    data = gzip.decompress(warc.record(headers, whole, True))
    cut = data[: data.index(whole) + 8]  # made up for the test: an archive that ends within a payload
    (tmp_path / "plain.warc").write_bytes(cut)
    (tmp_path / "packed.warc.gz").write_bytes(warc.gzip_member(cut))
    rows = warc.read_archives(spark, tmp_path.as_uri(), "payload_bytes long, payload_digest string").collect()
    assert [tuple(row) for row in rows] == [(8, digest(whole[:8]))] * 2


def test_small_payloads_are_all_responses(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rows = warc.read_archives(spark, warc.write_archives(pages, least_bytes=100), "record_type string").collect()
    assert {row["record_type"] for row in rows} == {"response"} and len(rows) == len(PAGES)


def test_conditions_on_headers_reach_the_source(spark, folder):
    some = warc.read_archives(spark, folder).filter((F.col("record_type") == "response") & F.col("target_uri").startswith("http://b"))
    assert {row["target_uri"][-1] for row in some.collect()} == {"d", "5", "6", "7"}
    reader = warc.ArchiveReader(folder, None or some.schema)
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_bytes",), 3)])) == [warc.EqualTo(("payload_bytes",), 3)]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(pages)).collect() == []


def test_unwanted_payloads_are_skipped_in_every_kind_of_archive():
    headers = lambda kind: {"WARC-Type": kind, "WARC-Record-ID": "<urn:page:1>"}
    members = [warc.record(headers(kind), payload, True) for kind, payload in (("response", b"a" * 10**6), ("resource", b"b" * 9), ("response", b""))]
    marked, plain = b"".join(members), b"".join(map(gzip.decompress, members))
    unmarked = b"".join(gzip.compress(gzip.decompress(member)) for member in members)
    for data in (marked, plain, unmarked):
        stream = lambda: io.BufferedReader(io.BytesIO(data))
        every = [payload for _, _, payload in warc.read_records(stream(), lambda _: True, True)]
        assert every == [b"a" * 10**6, b"b" * 9, b""]
        chosen = list(warc.read_records(stream(), lambda head: head["warc-type"] == "resource", True))
        assert [payload for _, _, payload in chosen] == [b"b" * 9]
        assert [payload for _, _, payload in warc.read_records(stream(), lambda _: True, False)] == [None] * 3


BLOCKS = {
    "warcinfo": ("application/warc-fields", b"software: x\r\n\r\nformat: y\r\n"),
    "resource": ("text/plain", b"one\r\n\r\ntwo " * 900),
    "conversion": ("text/plain; charset=utf-8", "plain text é, no headers".encode()),
    "metadata": (None, b""),
    "response": ("application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\nbody"),
}


def test_payloads_of_every_record_type_come_back_whole():
    whole = []
    for kind, (content, block) in BLOCKS.items():
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nContent-Length: {len(block)}\r\n" + (f"Content-Type: {content}\r\n" if content else "")
        whole.append(head.encode() + b"\r\n" + block + b"\r\n\r\n")
    want = {kind: b"body" if kind == "response" else block for kind, (_, block) in BLOCKS.items()}
    for pack in (bytes, gzip.compress, warc.gzip_member):
        stream = io.BufferedReader(io.BytesIO(b"".join(map(pack, whole))))
        assert {headers["warc-type"]: payload for headers, _, payload in warc.read_records(stream, lambda _: True, True)} == want
