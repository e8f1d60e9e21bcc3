"""Order-independent document fingerprints that can be updated without the document.

A text is taken as a multiset of paragraphs. Every paragraph is hashed to a vector of
numbers, and the fingerprint is their sum, each number modulo 2**64, after the count of
paragraphs modulo 2**32. Texts with the same paragraphs in any order have equal
fingerprints, and a paragraph is added to or removed from a fingerprint by adding or
subtracting its vector.

The first few numbers are drawn evenly from all of 64 bits and tell whether texts are
equal: a paragraph would have to occur some 2**60 times to leave no trace in them.

The others are drawn from a Cauchy distribution. A sum of such numbers spreads in
proportion to how many they are, so the difference of two fingerprints spreads as widely
as the number of paragraphs that differ, repeated ones included, however long the texts.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.llm.batches import id_and_text

# A paragraph ends with a line, or within a long line with a sentence.
PARAGRAPH_END = re.compile(r"\n|(?<=[.!?])\s")
EXACT, WIDTH = 4, 96  # numbers that tell equality, and likeness
UNIT = 2**8  # steps of a whole number
SLICE = 4096  # paragraphs hashed at a time
Fingerprint = tuple[int, np.ndarray]


def paragraphs(text: str) -> list[str]:
    return [part for part in PARAGRAPH_END.split(text) if part and not part.isspace()]


def vectors(parts: list[str]) -> np.ndarray:
    """A row of ``EXACT`` and then ``WIDTH`` numbers per paragraph.

    For the latter, with w even between -1/2 and 1/2, 1/w - 4w is within a few hundredths of the Cauchy
    distribution of scale pi. Unlike a tangent it comes out the same on every machine.
    """
    hashed = b"".join([hashlib.shake_128(part.encode("utf-8", "replace")).digest(8 * EXACT + 4 * WIDTH) for part in parts])
    rows = np.frombuffer(hashed, np.uint8).reshape(-1, 8 * EXACT + 4 * WIDTH)
    exact, drawn = rows[:, : 8 * EXACT].copy().view("<i8"), (rows[:, 8 * EXACT :].copy().view("<i4") + 0.5) / 2**32
    return np.hstack([exact, (UNIT * (1 / drawn - 4 * drawn)).astype(np.int64)])


def summed(parts: list[str]) -> Fingerprint:
    """The number of paragraphs and the sum of their vectors."""
    total = np.zeros(EXACT + WIDTH, np.int64)
    for at in range(0, len(parts), SLICE):
        total += vectors(parts[at : at + SLICE]).sum(0)
    return len(parts), total


def packed(print_: Fingerprint) -> bytes:
    return (print_[0] % 2**32).to_bytes(4, "little") + print_[1].astype("<i8").tobytes()


def unpacked(data: bytes) -> Fingerprint:
    return int.from_bytes(data[:4], "little"), np.frombuffer(data, "<i8", offset=4)


def estimated_likeness(one: Fingerprint, other: Fingerprint) -> float:
    """About the share of paragraphs that two texts have in common, from 0 to 1.

    The number of paragraphs that differ is the likeliest scale of the difference, found
    by halving, and off by a seventh or so. It is at least the difference of the counts.
    """
    apart, total = one[1] - other[1], one[0] + other[0]
    if not apart[:EXACT].any():
        return 1.0 if one[0] == other[0] else 0.0
    squares = (apart[EXACT:] / (np.pi * UNIT)) ** 2
    low, high = float(abs(one[0] - other[0])), float(total)
    for _ in range(20):
        middle = (low + high) / 2
        low, high = (middle, high) if (middle**2 / (middle**2 + squares)).mean() < 0.5 else (low, middle)
    return max(0.0, 1 - high / total) if total else 0.0


def print_of(text: str | None) -> bytes:
    return packed(summed(paragraphs(text or "")))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text as binary; a NULL text has that of an empty one, all zeros."""

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([print_of(text.as_py()) for text in texts], pa.binary())

    return of(text)


def fingerprint_pairs(text: Column, next_text: Column) -> Column:
    """A struct of the fingerprints ``print`` and ``next_print`` of two texts.

    Where rows follow each other, so that one's next text is the text of the row after it, each is hashed once.
    """

    @F.arrow_udf("print binary, next_print binary")
    def of(texts: pa.Array, next_texts: pa.Array) -> pa.Array:
        prints, next_prints, last = [], [], None
        for text, next_text in zip(texts, next_texts):
            text, next_text = text.as_py(), next_text.as_py()
            prints.append(next_prints[-1] if next_prints and text == last else print_of(text))
            next_prints.append(print_of(next_text))
            last = next_text
        return pa.StructArray.from_arrays([pa.array(prints, pa.binary()), pa.array(next_prints, pa.binary())], ["print", "next_print"])

    return of(text, next_text)


def updated(print_: Column, added: Column, removed: Column) -> Column:
    """The fingerprint after inserting and deleting paragraphs, given as texts; NULL for a NULL fingerprint."""

    def changed(old: bytes, more: str | None, less: str | None) -> bytes:
        (count, numbers), plus, minus = unpacked(old), summed(paragraphs(more or "")), summed(paragraphs(less or ""))
        return packed((count + plus[0] - minus[0], numbers + plus[1] - minus[1]))

    @F.arrow_udf("binary")
    def of(prints: pa.Array, added: pa.Array, removed: pa.Array) -> pa.Array:
        rows = zip(prints.to_pylist(), added.to_pylist(), removed.to_pylist())
        return pa.array([None if row[0] is None else changed(*row) for row in rows], pa.binary())

    return of(print_, added, removed)


def likeness(one: Column, other: Column) -> Column:
    """``estimated_likeness`` of two fingerprints; NULL if either is NULL."""

    @F.arrow_udf("double")
    def of(ones: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(ones.to_pylist(), others.to_pylist())
        return pa.array([None if a is None or b is None else estimated_likeness(unpacked(a), unpacked(b)) for a, b in pairs], pa.float64())

    return of(one, other)


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its fingerprint, and the text and fingerprint of the next one by id.

    Documents are dealt out by ranges of their id, and each range also gets the first
    document of the next range, so every text is shuffled once and no range needs another.
    After the last document comes the first. Documents without an id come first, and
    those that share an id follow each other by text. An empty table gives no rows.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 10 * parts)).first()[0] or []))
    above = F.array_size(F.filter(F.lit(cuts).cast("array<long>"), lambda cut: cut <= F.col("doc_id")))
    ranged = docs.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(above))
    least = ranged.groupBy(F.col("range").alias("of")).agg(F.min("doc_id").alias("least"))  # a row per range, so small enough to broadcast
    of_least = ranged.join(F.broadcast(least), (F.col("range") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("least")))
    firsts = of_least.groupBy("range").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    ranges = Window.orderBy("range")  # a row per range
    before = F.coalesce(F.lag("range").over(ranges), F.max("range").over(ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    borrowed = firsts.select("first.*", before.alias("range"), F.lit(True).alias("borrowed"))
    rows = ranged.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
    order = Window.partitionBy("range").orderBy("borrowed", "doc_id", "text")
    pairs = rows.withColumn("next_text", F.lead("text").over(order)).filter(~F.col("borrowed"))
    pairs = pairs.select("doc_id", "text", "next_text", fingerprint_pairs(F.col("text"), F.col("next_text")).alias("prints"))
    return pairs.select("doc_id", "text", "next_text", "prints.*")
