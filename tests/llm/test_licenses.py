"""Licence phrases and notices against a plain search of every text."""

import math
import re

import pytest

from cutover.llm import license_scan as scan
from tests.llm.rows import odd_texts, prose, table

GRANT = scan.NOTICES[-3][1]
TEXTS = [
    *odd_texts(),
    "The GNU General\nPublic-License, and again: gnu general public license gnu general public license.",
    "Apache License; CC BY, cc-by! MIT\tLICENSE",
    "an apache licenses commit license accc by",
    "Licensed under CC BY-NC 4.0.",
    "Licensed under the Apache License, Version 2.0.",
    "lİcense under the mİt license",
    prose(5, 3000) + "\n" + GRANT.upper().replace("FREE OF CHARGE", "gratis") + "\n" + prose(6, 500),
    prose(7, 70) + " " + GRANT.replace("\n", " ") + " " + prose(8, 70),
    GRANT[: len(GRANT) // 2],
]


def words_of(text):
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def places_of(words, phrase):
    phrase = phrase.split()
    return [at for at in range(len(words)) if words[at : at + len(phrase)] == phrase]


def best_notices(words):
    """Per label the greatest containment over all blocks, by comparing each block with each notice."""
    half = max(len(words_of(notice)) for _, notice in scan.NOTICES)
    out = {}
    for at in range(0, len(words), half):
        block = set(words[at : at + 2 * half])
        for label, notice in scan.NOTICES:
            wanted = set(words_of(notice))
            if len(block & wanted) >= math.ceil(scan.CONTAINMENT * len(wanted) - 1e-9):
                out[label] = max(out.get(label, 0), len(block & wanted) / len(wanted))
    return out


def expected(text):
    words = words_of(text)
    found = {phrase: places_of(words, phrase) for phrase in scan.PHRASES}
    every = [at for places in found.values() for at in places]
    base = {scan.PHRASES[phrase] for phrase, places in found.items() if places}
    notices = best_notices(words)
    joined = lambda labels: ",".join(sorted(labels))
    return (len(words), len(every), min(every, default=None), max(every, default=None), joined(base), joined(base | set(notices)), max(notices.values(), default=0.0))


def test_equals_a_search_of_every_text(spark):
    docs = table(spark, [*enumerate(TEXTS), (9, "mit license"), (None, TEXTS[-2])])
    rows = {}
    for row in scan.scan_licenses(docs).collect():
        rows.setdefault(row["doc_id"], []).append(tuple(row)[1:])
    assert len(rows) == len(TEXTS) + 1
    for at, text in enumerate(TEXTS):
        assert expected(text) in rows[at], text and text[:80]
    assert sorted(rows[9]) == sorted([expected(TEXTS[9]), expected("mit license")])
    assert rows[None] == [expected(TEXTS[-2])]
    assert "mit" in rows[len(TEXTS) - 3][0][5].split(",")
    assert [rows[at][0][5] for at in (14, 15)] == ["cc-by,cc-by-nc-4.0", "apache,apache-2.0"]


def test_other_notices_and_none(spark):
    docs = table(spark, [(1, "Alle Rechte vorbehalten, 2024"), (2, "nichts")])
    found = {row["doc_id"]: row["labels"] for row in scan.scan_licenses(docs, {}, [("reserved", "alle Rechte vorbehalten")]).collect()}
    assert found == {1: "reserved", 2: ""}
    assert {row["labels"] for row in scan.scan_licenses(docs, notices=[]).collect()} == {""}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_words(spark, rows):
    found = scan.scan_licenses(table(spark, rows)).collect()
    assert [tuple(row) for row in found] == [(1, 0, 0, None, None, "", "", 0.0)] * len(rows)


def test_only_built_in_functions_run(spark):
    plan = scan.scan_licenses(table(spark, [(1, "mit license")]))._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
