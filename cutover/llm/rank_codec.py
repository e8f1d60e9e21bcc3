"""Byte-level BPE encoding and decoding by a local file of ranks, with the tiktoken library."""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The pattern whose matches are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 100_000
CUT_CHARS = 20_000
# White space as the split pattern has it; Python's \s also takes the four separators 1C to 1F.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


@functools.lru_cache(maxsize=4)
def encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """An encoding by ``SPLIT_PATTERN``, and one that takes its whole input as a single match."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tuple(
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for name, pattern in (("split", SPLIT_PATTERN), ("whole", r"(?s:.+)"))
    )


def segments(text: str) -> Iterator[tuple[str, bool]]:
    """A long text cut where the pattern always cuts; TRUE marks a segment that is one match.

    The pattern's engine fails on a run of about a million spaces, so runs that long are
    taken out: all but the last space of a run form one match, unless the text ends there.
    """
    at = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield from ((part, False) for part in _cut(text[at : run.start()]))
        yield text[run.start() : end], True
        at = end
    yield from ((part, False) for part in _cut(text[at:]))


def _cut(text: str) -> Iterator[str]:
    at = 0
    while cut := SAFE_CUT.search(text, at + CUT_CHARS):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode_text(path: str, text: str) -> list[int]:
    """The ids of a text; strings of special tokens are ordinary text."""
    split, whole = encodings(path)
    if len(text) < LONG_TEXT:
        return split.encode_ordinary(text)
    return [token for part, single in segments(text) for token in (whole if single else split).encode_ordinary(part)]


def encode(text: Column, ranks: str) -> Column:
    """Ids of each text as little-endian unsigned 32-bit integers; a NULL text counts as an empty one.

    ``ranks`` names a file with one base64 token and its rank a line. A text of any
    length is encoded whole.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array([np.array(encode_text(ranks, text or ""), "<u4").tobytes() for text in texts.to_pylist()], pa.binary())

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The raw bytes that ids stand for, which need not be whole characters; NULL stays NULL.

    An id that the ranks don't hold is an error.
    """

    @F.arrow_udf("binary")
    def raw(values: pa.Array) -> pa.Array:
        split, _ = encodings(ranks)
        return pa.array(
            [None if v is None else split.decode_bytes(np.frombuffer(v, "<u4").tolist()) for v in values.to_pylist()], pa.binary()
        )

    return raw(ids)
