"""Packing tokenised documents into training sequences with almost no padding.

Documents longer than a sequence fill whole sequences first, which leaves ends of all
lengths below it. Combinations of two or three lengths that fill a sequence exactly are
listed, and non-negative least squares finds how often to use each so that together they
use up the histogram of lengths. Rounded down, these place most ends uncut. What is left
is packed greedily and cut where a sequence is full.

Every task packs its own documents, so nothing is shuffled and a sequence never depends on
another task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cutover.llm.batches import id_and_text, text_slices, texts_of
from cutover.llm.pieces import encode_text

WINDOW = 1024
BLOCK_ENDS = 32_768
COMMON_LENGTHS = 48
SWEEPS = 25
Piece = tuple[int, int, int]  # document's place in its block, first token, tokens


def combinations_filling(window: int, lengths: Counter) -> list[tuple[int, ...]]:
    """Pairs of lengths that fill the window, and triples of those lengths that pairs leave over most."""
    pairs = [(one, window - one) for one in lengths if one <= window - one and window - one in lengths]
    over = Counter({one: n - lengths.get(window - one, 0) for one, n in lengths.items() if n > lengths.get(window - one, 0)})
    common = sorted(one for one, _ in over.most_common(COMMON_LENGTHS))
    triples = [(a, b, window - a - b) for a in common for b in common if a <= b <= window - a - b and window - a - b in over]
    return pairs + triples


def repeat_counts(combinations: list[tuple[int, ...]], lengths: Counter) -> list[float]:
    """Non-negative least squares by coordinate descent: how often to use each combination."""
    left = defaultdict(float, lengths)
    uses = [sorted(Counter(parts).items()) for parts in combinations]
    norms = [sum(n * n for _, n in use) for use in uses]
    counts = [0.0] * len(uses)
    for _ in range(SWEEPS):
        for at, use in enumerate(uses):
            step = max(-counts[at], sum(n * left[length] for length, n in use) / norms[at])
            if step:
                counts[at] += step
                for length, n in use:
                    left[length] -= n * step
    return counts


def pack_ends(ends: list[Piece], window: int = WINDOW) -> Iterator[list[Piece]]:
    """Sequences of pieces holding every token of ``ends`` once; each is full, or as long as a power of two."""
    pools: dict[int, list[Piece]] = defaultdict(list)
    for piece in ends:
        pools[piece[2]].append(piece)
    lengths = Counter({length: len(pool) for length, pool in pools.items()})
    combinations = combinations_filling(window, lengths)
    for parts, count in sorted(zip(combinations, repeat_counts(combinations, lengths)), key=lambda found: -found[1]):
        need = Counter(parts)
        for _ in range(min([int(count), *(len(pools[length]) // n for length, n in need.items())])):
            yield [pools[length].pop() for length in parts]
    yield from _pack_rest({length: pool for length, pool in pools.items() if pool}, window)


def _pack_rest(pools: dict[int, list[Piece]], window: int) -> Iterator[list[Piece]]:
    """Fill sequences with the longest end that fits; if none does, with the beginning of the longest."""
    order = sorted(pools)
    sequence, room = [], window
    while order:
        fits = bisect_right(order, room)
        length = order[fits - 1] if fits else order[-1]
        doc, start, size = pools[length].pop()
        if not pools[length]:
            order.remove(length)
        if size > room:
            rest = size - room
            if not pools.setdefault(rest, []):
                order.insert(bisect_right(order, rest), rest)
            pools[rest].append((doc, start + room, rest))
            size = room
        sequence.append((doc, start, size))
        room -= size
        if not room:
            yield sequence
            sequence, room = [], window
    yield from powers_of_two(sequence)


def powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """An unfilled sequence cut into ones as long as powers of two, which need no padding."""
    left = sum(size for _, _, size in sequence)
    pieces = sequence[::-1]
    while left:
        room, out = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            doc, start, size = pieces.pop()
            if size > room:
                pieces.append((doc, start + room, size - room))
                size = room
            out.append((doc, start, size))
            room -= size
        yield out


SCHEMA = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and pack all tokens into sequences of at most ``window``.

    A row is a piece of a document: the tokens before it there (``start``), its ``length``,
    the document's tokens, the sequence, the tokens before it in the sequence (``offset``), and
    its ids as little-endian unsigned 32-bit integers. Every token lies in exactly one
    piece. Sequences are full but for at most a few per block of documents, whose lengths are
    powers of two. A NULL text counts as an empty one. Documents with equal or NULL ids
    are packed like any other. An empty table gives no rows.
    """

    def pack(batches):
        number = TaskContext.get().partitionId() << 36
        held: list[tuple[int | None, int, int, np.ndarray]] = []  # id, tokens, start of the end, ids of the end
        for batch in text_slices(batches, "text"):
            full = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch, "text")):
                ids = np.append(np.frombuffer(encode_text(tokenizer, text), "<u4"), np.uint32(end_id)).astype("<u4")
                cut = len(ids) // window * window
                for start in range(0, cut, window):
                    full.append((doc_id, start, window, len(ids), number, 0, ids[start : start + window].tobytes()))
                    number += 1
                if cut < len(ids):
                    held.append((doc_id, len(ids), cut, ids[cut:].copy()))
            yield rows_of(full)
            if len(held) >= BLOCK_ENDS:
                number, packed = placed(held, number)
                yield from packed
                held = []
        yield from placed(held, number)[1]

    def placed(held, number):
        """The next free sequence number, and the ends as rows."""
        rows, out = [], []
        for sequence in pack_ends([(at, 0, len(ids)) for at, (_, _, _, ids) in enumerate(held)], window):
            offset = 0
            for at, start, size in sequence:
                doc_id, tokens, before, ids = held[at]
                rows.append((doc_id, before + start, size, tokens, number, offset, ids[start : start + size].tobytes()))
                offset += size
            number += 1
            if len(rows) > 4000:
                out.append(rows_of(rows))
                rows = []
        return number, [*out, rows_of(rows)]

    def rows_of(rows) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows) if rows else [[]] * len(SCHEMA), SCHEMA)], schema=SCHEMA)

    columns = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return id_and_text(docs, id_col, text_col).mapInArrow(pack, columns)
