"""Text expressions: list cleaning, HTML stripping, accent folding, trigrams, tokens."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutover.functions.keys import as_col


def csv_list(c) -> Column:
    """Comma-separated text as an array: items trimmed of spaces, empty items dropped.

    Order and repeats are kept; NULL text gives NULL.
    """
    c = as_col(c)
    return F.filter(F.transform(F.split(c, ",", -1), lambda x: F.trim(x)), lambda x: x != "")


def render_list(arr) -> Column:
    """An array rendered as text, items joined with ', '."""
    return F.array_join(as_col(arr), ", ")


# HTML entities decoded in profile headlines. '&amp;' comes last so that
# '&amp;lt;' decodes once, to '&lt;'.
HTML_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
]


def strip_html(c) -> Column:
    """Every tag, from '<' to the next '>', becomes a space; common entities are decoded."""
    out = F.regexp_replace(as_col(c), r"<[^>]*>", " ")
    for entity, text in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(text))
    return out


def squash_spaces(c) -> Column:
    """Runs of white space become one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(as_col(c), r"\s+", " "))


def _fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base character plus marks.

    Built from the Unicode database: each such character maps to its base, so
    ``translate`` drops accents JVM-side the way decomposing and removing
    combining marks does.
    """
    src, dst = [], []
    for cp in range(0xC0, 0x2000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(x for x in decomposed if not unicodedata.combining(x))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_table()
_MARKS = "".join(chr(cp) for cp in range(0x300, 0x370))


def fold_accents(c) -> Column:
    """Lower case with accents removed ('Fênix' gives 'fenix')."""
    lowered = F.lower(as_col(c))
    folded = F.translate(lowered, _FOLD_FROM, _FOLD_TO)
    return F.translate(folded, _MARKS, "")


def trigram_set(c) -> Column:
    """Distinct trigrams of text split into words at non-alphanumeric characters.

    Each word is padded with two spaces before and one after; the set is the
    union over the words. The input is expected to be folded already.
    """
    words = F.filter(F.split(as_col(c), r"[^\p{L}\p{Nd}]+", -1), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(
            F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)
        ),
    )
    return F.array_distinct(F.flatten(grams))


# Word tokens: maximal runs of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def python_tokens(text: str) -> list[str]:
    """The same tokenisation in Python, for small driver-side inputs such as a query."""
    out, cur = [], []
    for ch in text.lower():
        cat = unicodedata.category(ch)
        if cat.startswith("L") or cat == "Nd":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def contains_word(text_col, word: str) -> Column:
    """Whole-word test: ``word`` bounded by non-alphanumerics or the text ends."""
    pattern = r"(?<![\p{L}\p{Nd}])\Q" + word + r"\E(?![\p{L}\p{Nd}])"
    return as_col(text_col).rlike(pattern)


__all__ = [
    "csv_list",
    "render_list",
    "strip_html",
    "squash_spaces",
    "fold_accents",
    "trigram_set",
    "python_tokens",
    "contains_word",
    "TOKEN_PATTERN",
]
