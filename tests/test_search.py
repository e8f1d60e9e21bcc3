"""Search operators against brute-force versions written here."""

import os
import tempfile
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from cutover.functions.text import fold_accents, python_tokens
from cutover.operators import search as S
from cutover.operators import vectors as V
from cutover.sources.store import TableStore

DATA = os.environ["TEST_DATA_DIR"]


def py_fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s.lower()) if not unicodedata.combining(c))


def py_grams(name):
    words = [w for w in "".join(c if (c.isalnum() and not c == "_") else " " for c in py_fold(name)).split() if w]
    out = set()
    for w in words:
        p = "  " + w + " "
        out |= {p[i:i + 3] for i in range(len(p) - 2)}
    return out


def test_fold(spark):
    df = spark.createDataFrame([("Fênix Ação ÜBER",)], "s string")
    assert df.select(fold_accents("s")).first()[0] == "fenix acao uber"


@pytest.mark.parametrize("sf", ["0.01", "0.1"])
def test_trigram_match_is_exact(spark, sf):
    base = os.path.join(DATA, f"sf{sf}")
    left = spark.read.parquet(f"{base}/crm_deals.parquet").select("org_name")
    right = spark.read.parquet(f"{base}/fin_people.parquet").select("nome")
    got = {(r["left_name"], r["right_name"]): r["similarity"] for r in S.trigram_match(left, right, 0.6).collect()}
    ln = {r[0] for r in left.collect() if r[0]}
    rn = {r[0] for r in right.collect() if r[0]}
    lg = {n: py_grams(n) for n in ln}
    rg = {n: py_grams(n) for n in rn}
    want = {}
    for a, ga in lg.items():
        for b, gb in rg.items():
            u = len(ga | gb)
            if u and 5 * len(ga & gb) >= 3 * u:
                want[(a, b)] = len(ga & gb) / u
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_fulltext_whole_words(spark):
    docs = spark.createDataFrame(
        [(1, "The thing, and then more.", "en"), (2, "a thenar thing", "en"), (3, "THING then", "en"),
         (4, "thing then", "fr"), (5, None, "en")],
        "doc_id bigint, text string, lang string",
    )
    toks = S.query_tokens("the thing and then")
    assert toks == ["thing", "then"]
    got = sorted(r[0] for r in docs.filter((F.col("lang") == "en") & S.fulltext_filter("text", toks)).collect())
    assert got == [1, 3]
    assert docs.filter(S.fulltext_filter("text", S.query_tokens("the and"))).count() == 0
    assert python_tokens("Ça-va 12x") == ["ça", "va", "12x"]


def test_search_document(spark):
    df = spark.createDataFrame(
        [("  Ana \n Lima ", "CFO,  CEO", None, "<p>Head&amp;lt; <b>x</b>&nbsp;y</p>", "", )],
        "name string, titles string, ind string, html string, resume string",
    )
    doc = df.select(S.search_document([F.col(c) for c in df.columns], html_parts=(3,))).first()[0]
    assert doc == "Ana Lima CFO, CEO Head&lt; x y"
    empty = spark.createDataFrame([(None, None)], "a string, b string")
    assert empty.select(S.search_document([F.col("a"), F.col("b")])).first()[0] == ""


def test_terms_are_literal(spark):
    df = spark.createDataFrame([("M&A e SÃO PAULO",), ("m_a",), ("100%",)], "t string")
    assert df.filter(S.any_term([F.col("t")], ["são paulo"])).count() == 1
    assert df.filter(S.any_term([F.col("t")], ["m%a"])).count() == 0
    assert df.filter(S.any_term([F.col("t")], ["%"])).count() == 1


def exact_top(vectors, q, k):
    qn = np.linalg.norm(q)
    out = []
    for vid, v in vectors:
        v = np.asarray(v, dtype=float)
        if len(v) != len(q) or np.linalg.norm(v) == 0:
            continue
        out.append((1 - v.dot(q) / (np.linalg.norm(v) * qn), vid))
    return sorted(out)[:k]


def test_cosine_search_and_its_index(spark):
    emb = spark.read.parquet(os.path.join(DATA, "sf0.1", "embeddings.parquet"))
    rows = {r["vec_id"]: r["embedding"] for r in emb.collect()}
    q = S.query_vector(emb)
    got = S.cosine_topk(emb, q, 10).collect()
    assert [r["vec_id"] for r in got] == [v for _, v in exact_top(rows.items(), np.asarray(q, dtype=float), 10)]
    assert [r["rank"] for r in got] == list(range(1, 11))

    store = TableStore(spark, tempfile.mkdtemp(prefix="codes-"))
    codes = V.current_codes(store, emb)
    built = store.manifest()
    assert codes.count() == len(rows)
    V.current_codes(store, emb)
    assert store.manifest() == built  # a second search builds nothing
    # Recall over many queries, with the codes ranked here as the search ranks them.
    coded = {r["vec_id"]: r["codes"] for r in codes.collect()}
    ids, matrix = list(coded), np.array(list(coded.values()), dtype=float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    for vec_id in ids[::50]:
        query = np.asarray(rows[vec_id], dtype=float)
        near = {ids[at] for at in np.argsort(-(matrix @ query), kind="stable")[: V.CANDIDATES]}
        assert len(near & {v for _, v in exact_top(rows.items(), query, 10)}) >= 9
    found = V.approx_topk(codes, emb, q, 10).collect()
    assert [tuple(r) for r in found] == [tuple(r) for r in got]
