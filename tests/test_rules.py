"""Key casts, contact rules and the lead score on rows built here."""

from cutover.functions.contact import email_type, phone_valid
from cutover.functions.keys import safe_bigint
from cutover.operators.leads import lead_quality_score


def test_safe_bigint(spark):
    cases = [
        ("007", 7), ("7", 7), ("-1", None), (" 12", None), ("12\n", None), ("", None), ("x1", None),
        ("98765432109876543210000402", None), ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None), ("١٢", None), (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "id string")
    got = {r["id"]: r["k"] for r in df.select("id", safe_bigint("id").alias("k")).collect()}
    for text, want in cases:
        assert got[text] == want, text


def test_email_and_phone(spark):
    emails = [
        (None, "none"), ("", "none"), ("  ", "corporate"), ("a@acme.example", "corporate"),
        ("x@GMAIL.example", "personal"), ("no-at-sign", "corporate"), ("b@oi.com.br", "personal"),
        ("c@oixcom.br", "corporate"), ("d@uol.com.br", "personal"), ("e@gmailx.com", "corporate"),
    ]
    df = spark.createDataFrame(emails, "e string, want string")
    for r in df.select("want", email_type("e").alias("got")).collect():
        assert r["got"] == r["want"]
    phones = [
        ("+55 11 91234-5678", True), ("5511912345678", True), ("(55) 1234-5678", True), ("55 1234-5678", False),
        ("(11) 3123-4567", True), ("55991234567", False), ("", False), (None, False), ("123", False),
    ]
    df = spark.createDataFrame(phones, "p string, want boolean")
    for r in df.select("p", "want", phone_valid("p").alias("got")).collect():
        assert r["got"] == r["want"], r["p"]


DEALS = "pipedrive_id bigint, title string, org_name string, person_name string, person_email string, " \
    "person_phone string, status string, stage_name string, activities_count int, notes string"


def test_lead_score_edge_rows(spark):
    # Contact data below is made up for the test.
    rows = [
        (1, "CFO project", "Acme", "Ana", "a@acme.example", "+55 11 91234-5678", "open", "s", 1, "[]", 100),
        (2, "New lead", None, "", "x@GMAIL.example", None, "open", "s", 0, "[]", 20),
        (3, "NEGÓCIO 7", None, None, None, "(11) 3123-4567", "open", "s", None, "[{}]", 35),
        (4, "", None, None, "no-at-sign", "55991234567", "open", "s", 0, None, 50),
        (5, None, None, None, None, None, None, None, None, None, 0),
    ]
    df = spark.createDataFrame([r[:-1] for r in rows], DEALS)
    got = {r["id"]: r for r in lead_quality_score(df).collect()}
    for r in rows:
        assert got[r[0]]["lqs"] == r[-1], r
    assert got[3]["notes_count"] == 1
    assert got[4]["pts_titulo"] == 10
    parts = ["pts_empresa", "pts_contato", "pts_email", "pts_telefone", "pts_atividade", "pts_titulo"]
    for g in got.values():
        assert g["lqs"] == sum(g[p] for p in parts)
