"""Small tables of made-up documents, odd ones included, shared by the tests of this folder."""

from __future__ import annotations

import random

SYLLABLES = {"en": "the and ing tion of er th wh ou ly", "de": "der die und sch ein keit ung ach zu über", "fr": "le la que eau tre ment ou è des une"}
# Columns that an operator may use under the same name.
CLASHING = ("text_", "range", "print", "n", "word", "ids", "score", "start", "payload")
SCHEMA = "doc_id long, text string, lang string, " + ", ".join(f"`{name}` string" for name in CLASHING)


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    parts = SYLLABLES[lang].split()
    made = ["".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words)]
    return "".join(word + (".\n" if at % 11 == 10 else " ") for at, word in enumerate(made)).strip()


def odd_texts() -> list[str | None]:
    """NULL, empty and blank texts, odd spacing, a special string, rare characters, a long word and a long text."""
    return [
        None,
        "",
        " ",
        "\n\n",
        " two  spaces \t and\r\n\n breaks ",
        "It's <|endoftext|> inside, don't 12'34 ***",
        "naïve — 日本語 😀 \x1c 　 end",
        "x" * 3000,
        prose(1, 30_000),
        "same text twice",
        "same text twice",
    ]


def table(spark, rows):
    """Documents ``(doc_id, text)`` or ``(doc_id, text, lang)`` with all the extra columns."""
    return spark.createDataFrame([(*row, *["en"][: 3 - len(row)], *CLASHING) for row in rows], SCHEMA)


def odd_table(spark):
    """Odd texts under rising ids, one row in two copies, and one without an id."""
    texts = odd_texts()
    return table(spark, [*enumerate(texts), (9, texts[9]), (None, "no id")])
