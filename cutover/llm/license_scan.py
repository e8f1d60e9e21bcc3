"""Licence phrases and notices in texts, found with built-in functions alone.

Phrases are found where their words stand one after another. Notices, which people reword,
are found by an exact set-similarity join: texts are cut into overlapping blocks of words, and
a block holds a notice if enough of the notice's distinct words lie in it. The words are
ordered by how often the corpus uses them, rarest first. A block that holds a notice must then
hold one of its first few words, and the places of the first word in common, in the notice
and in the block, tell how many more there can be. So only few blocks are compared in full.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.llm.batches import lower_ascii
from cutover.sources.scratch import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # between words in lower case
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # in either case

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Sentences by which works name their licence, with the label that each one stands for.
NOTICES = [
    ("agpl-3.0", "GNU Affero General Public License, version 3"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
CONTAINMENT = 0.9


def joined_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case, one space between them; empty for a NULL text.

    Words are runs of digits, a-z and characters beyond ASCII.
    """
    return F.btrim(F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS, " "))


def phrase_figures(joined: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    """A struct of the ``places`` of all phrases, the ``first`` and ``last`` word where one starts, and their ``labels``.

    ``joined`` comes from ``joined_words``. Words count from 0. Without a phrase ``first``
    and ``last`` are NULL and ``labels`` is empty. No phrase may begin with the words it ends with.
    """
    # Each word gets a space of its own on either side, so that phrases may follow one another.
    spaced = F.concat(F.lit(" "), F.replace(joined, F.lit(" "), F.lit("  ")), F.lit(" "))
    words = lambda part: ((F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2).cast("long")
    found = []
    for phrase, label in phrases.items():
        between = F.split(spaced, re.escape(" " + phrase.replace(" ", "  ") + " "))  # the text before, between and after its places
        last = words(spaced) - words(F.element_at(between, -1)) - len(phrase.split())
        place = F.struct(F.lit(label).alias("label"), (F.size(between) - 1).alias("n"), words(between[0]).alias("first"), last.alias("last"))
        found.append(F.when(F.contains(joined, F.lit(phrase)), place))
    found = F.array(*found).cast("array<struct<label: string, n: int, first: long, last: long>>")
    found = F.filter(found, lambda one: one["n"] > 0)
    figures = F.struct(
        F.aggregate(found, F.lit(0).cast("long"), lambda total, one: total + one["n"]).alias("places"),
        F.array_min(F.transform(found, lambda one: one["first"])).alias("first"),
        F.array_max(F.transform(found, lambda one: one["last"])).alias("last"),
        F.array_distinct(F.transform(found, lambda one: one["label"])).alias("labels"),
    )
    none = F.struct(F.lit(0).cast("long").alias("places"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"), F.array().cast("array<string>").alias("labels"))
    named = reduce(or_, (F.contains(joined, F.lit(phrase)) for phrase in phrases), F.lit(False))
    return F.when(named, figures).otherwise(none)


def notice_words(notice: str) -> list[str]:
    """The distinct words of a notice, as ``joined_words`` finds them, in the notice's order."""
    return list(dict.fromkeys(re.sub("[A-Z]+", lambda found: found[0].lower(), word) for word in re.findall(WORD, notice)))


def rarest_first(words: Column, texts: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """``vocabulary`` ordered by how many ``texts`` use each word, ties by the alphabet; ``words`` is an array.

    The result is as long as the vocabulary, which comes from the notices alone.
    """
    used = texts.select(F.explode(F.array_intersect(F.lit(list(vocabulary)), words)).alias("word"))
    counts = {row["word"]: row["count"] for row in used.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


class NoticeIndex:
    """Notices as sets of words in the order of their frequency, ready to be joined with blocks of text.

    ``texts`` are all the texts, in the column ``words``; they only set the order. A block of ``2 * half``
    words starts at every ``half``, which is as long as the longest notice, so each place of a
    notice lies whole in some block.
    """

    def __init__(self, texts: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT):
        sets = [(label, words) for label, notice in notices if (words := notice_words(notice))]
        self.half = max((len(re.findall(WORD, notice)) for _, notice in notices), default=1)
        self.order = rarest_first(F.col("words"), texts, sorted({word for _, words in sets for word in words})) if sets else []
        rank = {word: at for at, word in enumerate(self.order)}
        self.rows, self.rare = [], set()
        for label, words in sets:
            words = sorted(words, key=rank.get)
            need = math.ceil(containment * len(words) - 1e-9)
            for at, word in enumerate(words[: len(words) - need + 1]):
                self.rare.add(word)
                fields = {"word": word, "at": at, "label": label, "need": need, "notice": words}
                self.rows.append(F.struct(*[F.lit(value).alias(name) for name, value in fields.items()]))

    def blocks(self, words: Column) -> Column:
        """An array of the blocks with a rare word of some notice: ``block``, the word where it starts from 0, and its ``words``."""
        if not self.rare:
            return F.lit(None).cast("array<struct<block: int, words: array<string>>>")
        rare = F.lit(sorted(self.rare))
        starts = F.sequence(F.lit(0), F.size(words) - 1, F.lit(self.half))
        cut = F.transform(starts, lambda start: F.struct(start.alias("block"), F.slice(words, start + 1, 2 * self.half).alias("words")))
        return F.when(F.arrays_overlap(words, rare), F.filter(cut, lambda one: F.arrays_overlap(one["words"], rare)))

    def find(self, texts: DataFrame) -> DataFrame:
        """Every block in the column ``blocks`` of ``texts`` that holds enough of a notice's words, with the other columns.

        Adds ``block``, ``label`` and ``containment``, the share of the notice's distinct words. A block
        appears once for each rare word it shares with the notice.
        """
        others = [F.col(f"`{name}`") for name in texts.columns if name != "blocks"]
        held = texts.select(*others, F.inline("blocks")).select(*others, "block", F.array_intersect(F.lit(self.order).cast("array<string>"), F.col("words")).alias("held"))
        if not self.rows:
            return held.filter(F.lit(False)).select(*others, "block", F.lit("").alias("label"), F.lit(0.0).alias("containment"))
        index = texts.sparkSession.range(1).select(F.inline(F.array(*self.rows)))
        held = held.select(*others, "block", "held", F.posexplode("held").alias("place", "word"))
        long_enough = F.size("held") >= F.col("need")
        enough_left = F.least(F.size("notice") - F.col("at"), F.size("held") - F.col("place")) >= F.col("need")
        near = held.join(F.broadcast(index), "word").filter(long_enough & enough_left)  # the index is as long as the notices
        common = F.size(F.array_intersect("notice", "held"))
        return near.filter(common >= F.col("need")).select(*others, "block", "label", (common / F.size("notice")).alias("containment"))


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    containment: float = CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The licences that each whole text names.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (where the
    first and last of them start), ``base_labels`` (of phrases), ``labels`` (of phrases and notices), both sorted and
    joined by commas, and ``score``, the greatest containment of a notice found, else 0. A NULL text
    has no words. Rows that repeat an id are judged each by its own text, with or without an id.
    """
    text = docs[text_col]
    texts = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(text).alias("mark"), joined_words(text).alias("joined"))
    texts = texts.withColumn("words", F.split("joined", " "))
    index = NoticeIndex(texts.select("words"), notices, containment)
    n_words = F.when(F.col("joined") == "", 0).otherwise(F.size("words")).cast("long")
    figures = texts.select("doc_id", "mark", n_words.alias("n_words"), phrase_figures(F.col("joined"), phrases).alias("base"), index.blocks(F.col("words")).alias("blocks"))
    figures = stored(figures, "license-figures")
    found = index.find(figures.select(F.col("doc_id").alias("of_doc"), F.col("mark").alias("of_mark"), "blocks"))
    found = found.groupBy("of_doc", "of_mark").agg(F.collect_set("label").alias("more"), F.max("containment").alias("score"))
    both = figures.join(found, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("mark") == F.col("of_mark")), "left")
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    return both.select(
        "doc_id",
        "n_words",
        F.col("base.places").alias("n_base"),
        F.col("base.first").alias("first_word"),
        F.col("base.last").alias("last_word"),
        listed(F.col("base.labels")).alias("base_labels"),
        listed(F.array_union("base.labels", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
