"""Quality rules that compare a document's make-up with that of its language.

Prose of one language uses classes of characters and its commonest words in steady
shares. A document whose shares lie far from those of every known language, by the
Jensen-Shannon distance, is no ordinary prose: tables, markup, shouting, word salad.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.llm.batches import text_slices, texts_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

CLASSES = ("lower-case letter", "capital", "digit", "white space", "sentence mark", "other mark", "control", "beyond ASCII")
SENTENCE_MARKS = b".,;:!?'\"()-"


def _class_of(byte: int) -> int:
    char = bytes([byte])
    if byte >= 128:
        return 7
    if char.isspace():
        return 3
    for at, found in enumerate((char.islower(), char.isupper(), char.isdigit())):
        if found:
            return at
    return 4 if char in SENTENCE_MARKS else 5 if 32 < byte < 127 else 6


CLASS_TABLE = bytes(map(_class_of, range(256)))
CONTINUATION = bytes(range(0x80, 0xC0))  # of UTF-8: deleting these bytes leaves one byte a character

COMMON_WORDS = 32  # of each language, learnt from its documents
RARE_SHARE = 1 / 5000  # of the words that a task has seen of a language; rarer ones aren't handed on

MOST_COUNTED = 1_000_000

MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_CHARS_JUDGED = 200
MIN_WORDS_JUDGED = 100
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.33


def class_histogram(text: str) -> np.ndarray:
    """Characters of each class in ``CLASSES``."""
    return np.bincount(np.frombuffer(text.encode("utf-8", "replace").translate(CLASS_TABLE, CONTINUATION), np.uint8), minlength=len(CLASSES))


@dataclass(frozen=True)
class Reference:
    """What documents of one language are made of: characters per class, and its commonest words and their number."""

    classes: np.ndarray
    common: dict[str, float]
    n_words: float

    def word_histogram(self, counts: Mapping[str, float], total: float) -> np.ndarray:
        """How often each common word of this language occurs, and at the end all other words."""
        found = np.array([counts.get(word, 0) for word in self.common], np.float64)
        return np.append(found, total - found.sum())

    def word_distance(self, counts: Mapping[str, int], total: int) -> float:
        return js_distance(self.word_histogram(counts, total), self.word_histogram(self.common, self.n_words))


def js_distance(one: np.ndarray, other: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, 0 for equal shares to 1 for nothing in common."""
    if not one.sum() or not other.sum():
        return 0.0 if one.sum() == other.sum() else 1.0
    p, q = one / one.sum(), other / other.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        split = np.nansum(p * np.log2(p / middle)) + np.nansum(q * np.log2(q / middle))
    return float(np.sqrt(min(1.0, max(0.0, split / 2))))


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", words: int = COMMON_WORDS) -> dict[str, Reference]:
    """The make-up of each language, from all documents labelled with it.

    Tasks count all characters and words, and hand on their sums and the words with a share of at least
    ``RARE_SHARE``, so few words are shuffled and a common word's share is off by that much at most. The
    driver gets ``words`` words per language. Rows without text or language are skipped.
    """
    schema = pa.schema([("lang", pa.string()), ("kind", pa.string()), ("item", pa.string()), ("n", pa.float64())])

    def add_up(batches):
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(CLASSES)))
        counts: dict[str, Counter] = defaultdict(Counter)
        totals: Counter = Counter()
        for batch in text_slices(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch, "text")):
                found = WORD.findall(text.lower())
                classes[lang] += class_histogram(text)
                counts[lang].update(found)
                totals[lang] += len(found)
            for lang, seen in counts.items():
                if len(seen) > MOST_COUNTED:
                    counts[lang] = Counter(dict(seen.most_common(MOST_COUNTED // 2)))
        rows = [(lang, "class", str(at), n) for lang, sums in classes.items() for at, n in enumerate(sums)]
        rows += [(lang, "total", "", float(n)) for lang, n in totals.items()]
        rows += [(lang, "word", word, float(n)) for lang, seen in counts.items() for word, n in seen.items() if n >= RARE_SHARE * totals[lang] and word.isalpha()]
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)] if rows else [pa.nulls(0, field.type) for field in schema], schema=schema)

    known = docs.select(docs[text_col].alias("text"), docs[lang_col].alias("lang")).filter("text is not null and lang is not null")
    sums = known.mapInArrow(add_up, "lang string, kind string, item string, n double").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item"))
    found: dict[str, dict[str, dict[str, float]]] = defaultdict(lambda: defaultdict(dict))
    for row in sums.withColumn("place", place).filter(F.col("place") <= max(words, len(CLASSES))).orderBy("lang", "kind", "place").collect():
        found[row["lang"]][row["kind"]][row["item"]] = row["n"]
    return {
        lang: Reference(np.array([kinds["class"][str(at)] for at in range(len(CLASSES))]), dict(list(kinds["word"].items())[:words]), kinds["total"][""])
        for lang, kinds in found.items()
    }


def repeated_words(words: list[str]) -> int:
    """Words lying in a window of three words that occurs at least twice, its first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    once: set = set()
    more = {window for window in windows if window in once or once.add(window)}
    covered, reached = 0, 0
    for at, window in enumerate(windows):
        if window in more:
            covered += at + 3 - max(at, reached)
            reached = at + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def judge(text: str | None, references: Mapping[str, Reference]) -> dict:
    """All figures of one document and the verdict; see ``quality``."""
    text = text or ""
    words = WORD.findall(text)
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or repeated > MAX_REPEATED * len(words)
    classes = class_histogram(text)
    class_distance = word_distance = None
    if references and classes.sum() >= MIN_CHARS_JUDGED:
        class_distance = min(js_distance(classes, known.classes) for known in references.values())
    if references and len(words) >= MIN_WORDS_JUDGED:
        counts = Counter(map(str.lower, words))
        word_distance = min(known.word_distance(counts, len(words)) for known in references.values())
    near = (class_distance or 0) <= MAX_CLASS_DISTANCE and (word_distance or 0) <= MAX_WORD_DISTANCE
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "class_distance": class_distance,
        "word_distance": word_distance,
        "kept": not failed and near,
    }


FIGURES = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("class_distance", pa.float64()), ("word_distance", pa.float64()), ("kept", pa.bool_())]
)


def quality(text: Column, references: Mapping[str, Reference]) -> Column:
    """A struct of counts, distances and the verdict ``kept`` for each whole text.

    A document fails at once with fewer than ``MIN_WORDS`` words, or if more than half of
    its words lie in repeated three-word windows. Otherwise it is kept unless its shares
    of character classes or common words lie too far from those of every language.
    A distance is judged only for documents long enough to have steady shares, and is NULL
    for others. A NULL text counts as one without words. Without references only the
    first rules apply.
    """

    @F.arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, class_distance double, word_distance double, kept boolean"
    )
    def figures(texts: pa.Array) -> pa.Array:
        return pa.array([judge(text.as_py(), references) for text in texts], FIGURES)

    return figures(text)
