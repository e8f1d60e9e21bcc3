"""Fast encoding of whole texts: each distinct word is tokenised once per worker.

Byte-level BPE splits a text by a pattern before merging, and that pattern always
cuts before a single space between two non-space characters and around a single
line break. Encoding the pieces between those places separately therefore gives
exactly the ids of the whole text, and since words repeat, almost every piece is
found in the worker's cache.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterable

SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
KEPT_PIECES = 1_000_000
KEPT_LENGTH = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SpaceRun(Exception):
    """A text holds spaces or line breaks beside one another, which belong to one unit."""


class PieceTable(dict):
    """Values of pieces, worked out when first met; emptied when full, which bounds its memory."""

    def __init__(self, value: Callable[[str], object], prefix: str = "", known: dict | None = None):
        super().__init__(known or {})
        self._value, self._prefix, self._known = value, prefix, known or {}

    def __missing__(self, piece: str):
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise SpaceRun
        value = self._value(self._prefix + piece)
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.clear()
                self.update(self._known)
            self[piece] = value
        return value


class PieceCache:
    """The values of whole texts, each put together by ``join`` from the values of its pieces.

    ``known`` may hold values of pieces that follow a space, without that space.
    """

    def __init__(self, value: Callable[[str], object], join: Callable[[Iterable], object], known: dict | None = None):
        self._join = join
        self._first = PieceTable(value)
        self._inner = PieceTable(value, " ", known)
        self._any = functools.lru_cache(100_000)(value)
        self._line_break = value("\n")

    def of(self, text: str):
        first, inner, values = self._first, self._inner.__getitem__, []
        try:
            for line in text.split("\n"):
                words = line.split(" ")
                values.append(first[words[0]])
                del words[0]
                values.extend(map(inner, words))
                values.append(self._line_break)
        except SpaceRun:
            return self._join(map(self._any, SAFE_CUT.split(text)))
        values.pop()
        return self._join(values)


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte: printable ones stand for themselves, the rest follow from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + at) for at, byte in enumerate(rest)}


BYTE_LETTERS = _byte_letters()
LETTER_BYTES = {letter: byte for byte, letter in BYTE_LETTERS.items()}


def token_text(token: str) -> str | None:
    """The text of a token as the vocabulary of a byte-level BPE writes it, or None if it isn't made of whole characters."""
    try:
        return bytes(LETTER_BYTES[letter] for letter in token).decode()
    except (KeyError, UnicodeDecodeError):
        return None


LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch
CLOSING = ".,;:!?*#$%&"


def piece_encoder(path: str) -> Callable[[str], list[int]]:
    """A function giving the ids of a piece as the tokenizers library does.

    Punctuation that closes a word is always split from it, so it is encoded apart.
    A word of Latin letters is one unit of the split pattern and goes straight to the
    BPE model; anything else passes through the whole tokenizer.
    """
    tokenizer = load_tokenizer(path)
    merge = tokenizer.model.tokenize
    special = "".join(token.content for token in tokenizer.get_added_tokens_decoder().values())
    closing = "".join(mark for mark in CLOSING if mark not in special)
    whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    mark_ids = functools.lru_cache(10_000)(whole)

    def encode(piece: str) -> list[int]:
        word = piece.rstrip(closing)
        if not LATIN_WORD(word.removeprefix(" ")):
            return whole(piece)
        ids = [token.id for token in merge(word.encode().decode("latin-1").translate(BYTE_LETTERS))]
        return ids + mark_ids(piece[len(word) :]) if len(word) < len(piece) else ids

    return encode


@functools.lru_cache(maxsize=2)
def _id_cache(path: str) -> PieceCache:
    encode = piece_encoder(path)
    return PieceCache(lambda piece: array("I", encode(piece)).tobytes(), b"".join)


def encode_text(path: str, text: str) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit integers, as the tokenizers library gives them.

    ``path`` names the JSON file of a byte-level BPE tokenizer. Special strings inside
    the text are handled as the library does by default; none are added.
    """
    return _id_cache(path).of(text) if text else b""
