"""Web archives (WARC 1.1): a parallel writer and a Spark data source that reads them.

Every record is a gzip member of its own. As the format's annex on compression describes,
a member may tell its length in an extra field, so a reader that has parsed a record's
headers and doesn't want the payload goes on to the next member without inflating it.
Archives without that field, or not compressed at all, are read as well.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import posixpath
import struct
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith
from pyspark.sql.types import StructType

from cutover.llm.batches import text_slices
from cutover.llm.files import create, open_file
from cutover.sources.scratch import join_aggregate, new_folder

FILE_LIST = "_files.txt"
MEMBER = struct.Struct("<4BIBBH2sHII")  # gzip header with the extra field "sl": length of the member, length of its content
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEAD_END = b"\r\n\r\n"
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to"}
OF_PAYLOAD = {"payload", "payload_bytes", "payload_digest"}
BATCH_BYTES = 4 << 20


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    head = MEMBER.pack(0x1F, 0x8B, 8, 4, 0, 0, 255, 12, b"sl", 8, MEMBER.size + len(body) + 8, len(data) % 2**32)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) % 2**32)


def record(headers: dict[str, str | None], payload: bytes, stored: bool) -> bytes:
    """A record as a gzip member; its block is an HTTP response, without the body unless ``stored``."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += payload if stored else b""
    headers = {**headers, "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    clean = lambda value: value.replace("\r", "%0D").replace("\n", "%0A")
    head = "WARC/1.1\r\n" + "".join(f"{name}: {clean(value)}\r\n" for name, value in headers.items() if value is not None)
    return gzip_member(head.encode("utf-8", "replace") + b"\r\n" + block + HEAD_END)


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> str:
    """Write a record per page into a new folder of archives and return the folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id
    is stored as a response; the others become revisits that refer to it. Record ids are
    ``<urn:page:ID>``. A NULL payload counts as an empty one. Rows that repeat both id and payload
    are stored alike. Pages without an id are always responses, with an empty id.
    """
    folder = new_folder(pages.sparkSession, "archives")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages[payload_col].cast("binary"), F.lit(b""))
    rows = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    rows = join_aggregate(rows, "sha1", original=F.max("id"))
    revisits = (F.octet_length("payload") >= least_bytes) & (F.col("id") != F.col("original"))
    rows = rows.withColumn("original", F.when(revisits, F.col("original")))

    def write(batches):
        batches = text_slices(batches, "payload")
        if (batch := next(batches, None)) is None:
            return
        with create(folder, "part", ".warc.gz") as (out, uri):
            while batch is not None:
                for row in batch.to_pylist():
                    original = row["original"]
                    headers = {
                        "WARC-Type": "response" if original is None else "revisit",
                        "WARC-Record-ID": f"<urn:page:{'' if row['id'] is None else row['id']}>",
                        "WARC-Date": date,
                        "WARC-Target-URI": row["url"],
                        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
                        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
                        "WARC-Profile": None if original is None else IDENTICAL,
                    }
                    out.write(record(headers, row["payload"], original is None))
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"file": [posixpath.basename(uri)]})

    files = [row["file"] for row in rows.mapInArrow(write, "file string").collect()]  # a name per archive
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(posixpath.join(path, FILE_LIST)) as out:
        out.write("\n".join(sorted(files)).encode())
    return folder


def parse_head(data: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    fields = (line.partition(b":") for line in data.split(b"\r\n")[1:])
    return {name.decode("utf-8", "replace").strip().lower(): value.decode("utf-8", "replace").strip() for name, _, value in fields if name}


def is_http(headers: dict[str, str]) -> bool:
    """Whether a record's block is an HTTP message, whose own headers come before the payload; any other block is the payload."""
    return headers.get("content-type", "").lower().startswith("application/http")


def read_records(stream: io.BufferedReader, wanted: Callable[[dict[str, str]], bool], with_payload: bool) -> Iterator[tuple[dict[str, str], dict[str, str], bytes | None]]:
    """``(headers, HTTP headers, payload)`` of the wanted records; payloads only if asked for."""
    while start := stream.peek(4)[:4]:
        if start[:2] == b"\x1f\x8b":
            yield from _compressed(stream, wanted, with_payload)
        elif start[:2] == b"\r\n":
            stream.read(2)
        else:
            yield from _plain(stream, wanted, with_payload)


def _compressed(stream, wanted, with_payload):
    at, first = stream.tell(), stream.peek(MEMBER.size)[: MEMBER.size]
    size = None
    if len(first) == MEMBER.size and first[3] & 4 and first[12:14] == b"sl":
        size = MEMBER.unpack(first)[-2]
    unpack = zlib.decompressobj(31)

    def split(data: bytes) -> tuple[bytes, bytes]:
        """The data up to its first blank line, read on as far as needed, and what follows."""
        while not unpack.eof and HEAD_END not in data and (chunk := stream.read(2048)):
            data += unpack.decompress(chunk)
        head, _, rest = data.partition(HEAD_END)
        return head, rest

    head, payload = split(b"")
    headers, http = parse_head(head), b""
    left = int(headers.get("content-length", 0))
    take = wanted(headers)
    if take and is_http(headers):
        http, payload = split(payload)
        left -= len(http) + len(HEAD_END)
    if take and with_payload or size is None:
        rest = []
        while not unpack.eof and (chunk := stream.read(1 << 16)):
            rest.append(unpack.decompress(chunk) if take and with_payload else unpack.decompress(chunk)[:0])
        payload = (payload + b"".join(rest))[: max(0, left)]
        size = stream.tell() - len(unpack.unused_data) - at
    stream.seek(at + size)
    if take:
        yield headers, parse_head(http), payload if with_payload else None


def _plain(stream, wanted, with_payload):
    head = b""
    while (line := stream.readline()) not in (b"\r\n", b""):
        head += line
    headers = parse_head(head)
    left = int(headers.get("content-length", 0))
    if not wanted(headers):
        stream.seek(left, io.SEEK_CUR)
        return
    http = b""
    if is_http(headers):
        while left and (line := stream.readline(left)) not in (b"\r\n", b""):
            http, left = http + line, left - len(line)
        left -= 2 if left else 0
    payload = stream.read(left) if with_payload else stream.seek(left, io.SEEK_CUR) and None
    yield headers, parse_head(http), payload


class ArchiveFile(InputPartition):
    def __init__(self, uri: str):
        self.uri = uri


class ArchiveReader(DataSourceReader):
    """Reads a partition per archive, with conditions on headers tested before a payload is touched."""

    def __init__(self, folder: str, schema: StructType):
        self._folder, self._columns = folder, schema.fieldNames()
        self._tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            column = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
            if column in HEADERS and isinstance(one, EqualTo):
                self._tests.append((column, "in", (one.value,)))
            elif column in HEADERS and isinstance(one, In):
                self._tests.append((column, "in", tuple(one.value)))
            elif column in HEADERS and isinstance(one, StringStartsWith):
                self._tests.append((column, "starts", one.value))
            else:
                yield one

    def partitions(self) -> list[ArchiveFile]:
        """The archives that the writer listed, or all in the folder if there is no list."""
        system, path = fs.FileSystem.from_uri(self._folder)
        listed = posixpath.join(path, FILE_LIST)
        if system.get_file_info(listed).type == fs.FileType.File:
            with system.open_input_stream(listed) as file:
                names = file.read().decode().split()
        else:
            names = [info.base_name for info in system.get_file_info(fs.FileSelector(path)) if info.base_name.endswith((".warc", ".warc.gz"))]
        return [ArchiveFile(posixpath.join(self._folder, name)) for name in sorted(names)]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for column, test, value in self._tests:
            found = headers.get(HEADERS[column])
            if found is None or (found not in value if test == "in" else not found.startswith(value)):
                return False
        return True

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None or not hasattr(partition, "uri"):  # a folder without archives
            return
        types = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(name, types.get(name, pa.string())) for name in self._columns])
        rows, size = [], 0
        with open_file(partition.uri) as file:
            for headers, http, payload in read_records(io.BufferedReader(file, 1 << 18), self._wanted, not OF_PAYLOAD.isdisjoint(self._columns)):
                row = {name: headers.get(field) for name, field in HEADERS.items()} | payload_fields(headers, http, payload)
                rows.append({name: row[name] for name in self._columns})
                size += 500 + len(rows[-1].get("payload") or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def payload_fields(headers: dict[str, str], http: dict[str, str], payload: bytes | None) -> dict:
    """The payload, if it was read, with its length and SHA-1; a revisit stores none, so its headers tell them."""
    if payload is None:
        return {}
    if headers.get("warc-type") == "revisit":
        size, digest = http.get("content-length", ""), headers.get("warc-payload-digest")
        return {"payload": payload, "payload_bytes": int(size) if size.isdigit() else None, "payload_digest": digest and digest.removeprefix("sha1:")}
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


class ArchiveSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema without the payload's columns leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], schema)


def read_archives(spark: SparkSession, folder: str, columns: str = SCHEMA) -> DataFrame:
    """The records of a folder of archives, one partition per archive.

    ``columns`` is a list of some of the columns in ``SCHEMA`` with their types. Payloads are
    inflated only if they, their length or their digest are among them, and only for records that
    pass the conditions on headers. Length and digest are those of the payload as stored, so a cut
    one shows. A revisit has an empty payload; its headers give length and digest of the page itself.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").schema(columns).load(folder)
