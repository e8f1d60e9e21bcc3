"""Groups of profiles of one person, and nearest vectors, against brute force on rows built here."""

import itertools
import math
import random
import unicodedata

import numpy as np
import pytest

from cutover.operators.duplicates import same_person_groups
from cutover.operators.matches import nearest_in_other
from cutover.plans import profiles, search
from cutover.plans.sql import load_sql
from cutover.sources.store import TableStore

from .oracle import assert_same


def fold(text):
    return "".join(c for c in unicodedata.normalize("NFD", (text or "").lower()) if not unicodedata.combining(c))


def grams(name):
    words = "".join(c if c.isalnum() else " " for c in fold(name)).split()
    return {f"  {word} "[at : at + 3] for word in words for at in range(len(word) + 1)}


def digits(phone):
    phone = (phone or "").removeprefix("+").removeprefix("55")
    found = "".join(filter(str.isdigit, phone))
    return found if len(found) in (10, 11) else ""


def groups_by_brute_force(rows):
    group = {row[0]: row[0] for row in rows if row[0] is not None}
    for one, other in itertools.combinations([row for row in rows if row[0] is not None], 2):
        a, b = grams(one[1]), grams(other[1])
        contact = (fold(one[2]).strip() and fold(one[2]).strip() == fold(other[2]).strip()) or (digits(one[3]) and digits(one[3]) == digits(other[3]))
        if contact and a and b and 5 * len(a & b) >= 3 * len(a | b):
            low, high = sorted((group[one[0]], group[other[0]]))
            group = {key: low if value == high else value for key, value in group.items()}
    sizes = {value: list(group.values()).count(value) for value in group.values()}
    return {(key, value, sizes[value]) for key, value in group.items() if sizes[value] > 1}


def test_people_equal_brute_force(spark):
    # Invented people; one phone is shared by a third of them, as an agency's would be.
    rng = random.Random(5)
    names = ["Ana Souza", "ANA SOUZA", "Aná  Sousa", "Ana Souza Lima", "Bruno Reis", "Bruno Reiss", "Léo", "leo", "", None, "--", "李 小龙"]
    emails = [None, "", "  ", "a@x.example", " Á@x.example\t", "b@x.example", "c@x.example"]
    phones = [None, "+55 11 99999-0000", "11999990000", "123", "21 3333 4444"]
    rows = [(at, rng.choice(names), rng.choice(emails) if at % 4 == 0 else f"{at}@y.example", phones[1] if at % 3 == 0 else f"119{at:08}") for at in range(150)]
    rows += [rows[6], (9, "Bruno Reis", "b@x.example", None), (None, "Ana Souza", "a@x.example", phones[2])]
    table = spark.createDataFrame(rows, "id long, name string, email string, phone string")
    got = [tuple(row) for row in same_person_groups(table).collect()]
    assert len(got) == len(set(got)) and set(got) == groups_by_brute_force(rows)
    assert same_person_groups(table.filter("id < 0")).collect() == []


def test_people_equal_their_sql(spark, data_dir):
    assert_same(profiles.duplicate_profile_alert(spark, data_dir), data_dir, load_sql("duplicate_profile_alert"))


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_nearest_vectors_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    draw = lambda start, n, length: [(start + at, rng.normal(size=length).tolist()) for at in range(n)]
    unusable = [(900, None), (901, []), (902, [0.0, 0.0, 0.0]), (903, [1.0, None, 2.0]), (904, [math.nan, 1.0, 1.0]), (905, [math.inf, 1.0, 1.0])]
    queries, others = draw(0, 30, 3) + draw(100, 3, 2) + draw(200, 2, 5) + unusable, draw(300, 25, 3) + draw(400, 2, 2) + unusable
    queries.append(queries[0])
    schema = "vec_id long, embedding array<double>"
    found = nearest_in_other(spark.createDataFrame(queries, schema), spark.createDataFrame(others, schema), 4, block_rows=block_rows)
    got = {(row["query_id"], row["other_id"]): row["similarity"] for row in found.collect()}
    want = {}
    for at, vector in queries[:35]:
        near = [(float(np.dot(vector, v) / np.linalg.norm(vector) / np.linalg.norm(v)), other) for other, v in others[:27] if len(v) == len(vector)]
        want |= {(at, other): similarity for similarity, other in sorted(near, reverse=True)[:4]}
    assert got == pytest.approx(want)
    assert found.count() == len(want) == 30 * 4 + 3 * 2


def test_matches_replace_the_stored_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rows = lambda *ids: spark.createDataFrame([(at, [1.0, float(at)]) for at in ids], "vec_id long, embedding array<double>")
    search.refresh_profile_matches(store, rows(1, 2), rows(10))
    assert search.refresh_profile_matches(store, rows(3), rows(10, 20)).count() == 2
    assert {row["chief_id"] for row in store.read("profile_matches").collect()} == {3}
    assert search.refresh_profile_matches(store, rows(3), rows(10).limit(0)).collect() == []
