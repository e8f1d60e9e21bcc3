"""Token ids of a corpus in seekable Zstandard files.

A file is a row of independent Zstandard frames followed by a seek table in
a skippable frame, as the public "Zstandard seekable format" lays down: for each
frame its compressed size, its size and the low 32 bits of its XXH64. Ordinary
Zstandard tools can decompress such a file; a reader that wants a few documents
fetches the seek table and the index, then only the frames holding them.

The last frame is the index: an int64 header (bytes per id, number of documents),
then all document ids and all token counts as int64. The frames before it hold the
ids of the documents, back to back, in order of document id.
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutover.llm.batches import id_and_text, text_slices, texts_of
from cutover.llm.files import create, open_file
from cutover.llm.pieces import encode_text, load_tokenizer
from cutover.sources.scratch import new_folder, stored

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
CHECKSUMS = 0x80
FRAME_BYTES = 256 << 10
NULL_ID = -(2**63)


class DamagedFrame(ValueError):
    """A frame's content doesn't match its checksum in the seek table."""


class TokenFileWriter:
    """Writes documents one after another; ``width`` is the number of bytes per id, 2 or 4."""

    def __init__(self, out, width: int = 4, frame_bytes: int = FRAME_BYTES):
        self._out, self._width, self._frame_bytes = out, width, frame_bytes
        self._packer = zstandard.ZstdCompressor(level=3)
        self._open = bytearray()
        self._frames: list[tuple[int, int, int]] = []
        self._ids: list[int] = []
        self._counts: list[int] = []

    def add(self, doc_id: int | None, tokens: np.ndarray) -> None:
        self._ids.append(NULL_ID if doc_id is None else doc_id)
        self._counts.append(len(tokens))
        self._open += tokens.astype(f"<u{self._width}").tobytes()
        most = 4 * self._frame_bytes  # a frame ends with a document unless that would make it longer than this
        while len(self._open) >= self._frame_bytes:
            self._frame(bytes(self._open[:most]))
            del self._open[:most]

    def _frame(self, data: bytes) -> None:
        packed = self._packer.compress(data)
        self._out.write(packed)
        self._frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        if self._open:
            self._frame(bytes(self._open))
        self._frame(np.array([self._width, len(self._ids), *self._ids, *self._counts], dtype="<i8").tobytes())
        table = b"".join(struct.pack("<III", *frame) for frame in self._frames)
        table += FOOTER.pack(len(self._frames), CHECKSUMS, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class TokenFileReader:
    """Reads documents of one file, fetching only the frames they lie in."""

    def __init__(self, source):
        self._source = source
        size = source.size()
        count, flags, magic = FOOTER.unpack(self._fetch(size - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC or not flags & CHECKSUMS:
            raise ValueError("not a seekable Zstandard file with checksums")
        table = np.frombuffer(self._fetch(size - FOOTER.size - 12 * count, 12 * count), "<u4").reshape(-1, 3)
        self._sizes = table.astype(np.int64)
        self._at = np.concatenate([[0], np.cumsum(self._sizes[:, 0])])
        self._from = np.concatenate([[0], np.cumsum(self._sizes[:, 1])])
        self._last: tuple[int, bytes] = (-1, b"")
        index = np.frombuffer(self.frame(count - 1), "<i8")
        self._width, docs = int(index[0]), int(index[1])
        self.doc_ids, self.counts = index[2 : 2 + docs], index[2 + docs :]
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])

    def _fetch(self, at: int, size: int) -> bytes:
        self._source.seek(int(at))
        return self._source.read(int(size))

    def frame(self, k: int) -> bytes:
        """The content of frame ``k``, checked against its checksum."""
        if self._last[0] != k:
            data = zstandard.ZstdDecompressor().decompress(self._fetch(self._at[k], self._sizes[k, 0]))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self._sizes[k, 2]:
                raise DamagedFrame(f"frame {k}")
            self._last = (k, data)
        return self._last[1]

    def documents(self, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """``(doc_id, tokens before it in the file, ids as little-endian unsigned 32-bit integers)``."""
        chosen = range(len(self.doc_ids)) if wanted is None else np.flatnonzero(np.isin(self.doc_ids, list(wanted)))
        for k in chosen:
            begin, end = self.starts[k] * self._width, self.starts[k + 1] * self._width
            parts = []
            if end > begin:
                first, last = np.searchsorted(self._from, [begin, end - 1], side="right") - 1
                for at in range(first, last + 1):
                    parts.append(self.frame(at)[max(0, begin - self._from[at]) : end - self._from[at]])
            tokens = np.frombuffer(b"".join(parts), f"<u{self._width}").astype("<u4")
            doc_id = int(self.doc_ids[k])
            yield None if doc_id == NULL_ID else doc_id, int(self.starts[k]), tokens.tobytes()


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text and write the ids in ascending order of document id; returns the table of files.

    Documents are dealt out by ranges of their id and sorted within each range, and
    every range becomes one file. The result has a row per file: its place among the
    files, its URI, its least and greatest id, its documents, its tokens, and the tokens
    in the files before it. ``end_id`` is appended to each document. A NULL text is
    encoded as an empty one; documents without an id come first; documents that share
    an id are all written, ordered by text. An empty table gives no files.
    """
    folder = new_folder(docs.sparkSession, "token-files")

    def write(batches):
        width = 2 if max(load_tokenizer(tokenizer).get_vocab_size(), end_id or 0) <= 1 << 16 else 4
        end = np.array([] if end_id is None else [end_id], dtype="<u4")
        batches = text_slices(batches, "text")
        if (batch := next(batches, None)) is None:
            return
        part = TaskContext.get().partitionId()
        count = tokens = 0
        least = most = None
        with create(folder, f"part-{part:06d}", ".zst") as (out, uri):
            writer = TokenFileWriter(out, width)
            while batch is not None:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch, "text")):
                    ids = np.concatenate([np.frombuffer(encode_text(tokenizer, text), "<u4"), end])
                    writer.add(doc_id, ids)
                    count, tokens = count + 1, tokens + len(ids)
                    least, most = doc_id if least is None else least, doc_id
                batch = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "uri": uri, "least": least, "most": most, "docs": count, "tokens": tokens}], files_schema
        )

    files_schema = pa.schema(
        [("part", pa.int32()), ("uri", pa.string()), *((name, pa.int64()) for name in ("least", "most", "docs", "tokens"))]
    )
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part int, uri string, least long, most long, docs long, tokens long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return stored(files, "token-file-list").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, doc_ids: Collection[int] | None = None) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it in the corpus; ``ids`` are
    little-endian unsigned 32-bit integers. With ``doc_ids`` only those documents are
    read, and only their frames decompressed.
    """
    if doc_ids is not None:
        doc_ids = sorted(doc_ids)
        files = files.filter(F.exists(F.lit(doc_ids).cast("array<long>"), lambda one: one.between(F.col("least"), F.col("most"))))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches):
        for batch in batches:
            for uri, base in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist()):
                with open_file(uri) as source:
                    rows, size = [], 0
                    for doc_id, start, ids in TokenFileReader(source).documents(doc_ids):
                        rows.append({"doc_id": doc_id, "start": base + start, "n_tokens": len(ids) // 4, "ids": ids})
                        size += len(ids)
                        if size > FRAME_BYTES * 16:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spread = files.select("uri", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
