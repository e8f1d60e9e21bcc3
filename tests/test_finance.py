"""Finance rules on rows built here: validity, classification order, aging buckets, rounding."""

import datetime
from decimal import Decimal

from cutover.functions.finance import category_class, invoice_valid
from cutover.operators import finance as OF

D = datetime.date


def test_invoice_validity_is_case_sensitive(spark):
    df = spark.createDataFrame([("CANCELADA",), ("cancelada",), (None,), ("EMITIDA",), ("NEGATED",)], "status string")
    got = [r["v"] for r in df.select(invoice_valid().alias("v")).collect()]
    assert got == [False, True, True, True, False]


def test_category_rules_first_match_wins(spark):
    names = [
        ("Repasse Descentralizado", "descentralizado"), ("REPASSE CENTRALIZADO", "centralizado"),
        ("Pagamento fora do  sistema", "descentralizado"), ("extra\nconta", "descentralizado"),
        ("Repasse   ao chief", "centralizado"), ("Chief centralização", "centralizado"),
        ("Impostos", "outros"), ("CENTRALIZAÇÃO", "centralizado"),
    ]
    df = spark.createDataFrame(names, "nome string, want string")
    for r in df.select("nome", "want", category_class("nome").alias("got")).collect():
        assert r["got"] == r["want"], r["nome"]


EVENTS = (
    "conta_azul_id string, tipo string, pessoa_uuid string, categoria_uuid string, valor decimal(15,2), "
    "data_competencia date, data_vencimento date, descricao string, status string, raw_payload string"
)


def test_aging_buckets(spark):
    as_of = D(2025, 9, 30)
    lates = [-1, 30, 31, 60, 61, 90, 91]
    want = ["0-30", "0-30", "31-60", "31-60", "61-90", "61-90", "90+"]
    rows = [
        (f"e{i}", "RECEBER", None, None, Decimal("10.00"), None, as_of - datetime.timedelta(days=d), None, "OVERDUE", "{}")
        for i, d in enumerate(lates)
    ]
    rows.append(("paid", "RECEBER", None, None, Decimal("10.00"), None, as_of, None, "OVERDUE", '{"nao_pago": 0}'))
    rows.append(("other", "RECEBER", None, None, Decimal("10.00"), None, as_of, None, "overdue", "{}"))
    ev = spark.createDataFrame(rows, EVENTS)
    people = spark.createDataFrame([], "conta_azul_id string, nome string, documento string")
    out = {r["evento_id"]: r for r in OF.receivables_aging(ev, people, as_of).collect()}
    assert set(out) == {f"e{i}" for i in range(len(lates))}
    for i, (d, w) in enumerate(zip(lates, want)):
        assert out[f"e{i}"]["faixa_aging"] == w and out[f"e{i}"]["dias_atraso"] == d
        assert out[f"e{i}"]["valor_pago"] == Decimal("0.00") and out[f"e{i}"]["valor_aberto"] == Decimal("10.00")


def test_take_rate_rounds_exact_quotient(spark):
    # 1/8 = 0.125 exactly; 2/3 rounds down at the fifth place; negative commission rounds away from zero.
    tpv = spark.createDataFrame(
        [(D(2025, 1, 1), Decimal("8.00")), (D(2025, 2, 1), Decimal("3.00")), (D(2025, 3, 1), Decimal("0.00")),
         (D(2025, 4, 1), Decimal("16.00")), (D(2025, 9, 1), Decimal("1.00"))],
        "mes date, tpv_total decimal(38,2)",
    )
    com = spark.createDataFrame(
        [(D(2025, 1, 1), Decimal("1.00")), (D(2025, 2, 1), Decimal("2.00")), (D(2025, 3, 1), Decimal("1.00")),
         (D(2025, 4, 1), Decimal("-0.01"))],
        "mes date, comissao_competencia decimal(38,2)",
    )
    out = {r["mes"]: r["take_rate"] for r in OF.monthly_take_rate(tpv, com, "2025-09-30").collect()}
    assert out == {D(2025, 1, 1): Decimal("0.1250"), D(2025, 2, 1): Decimal("0.6667"), D(2025, 3, 1): None,
                   D(2025, 4, 1): Decimal("-0.0006")}


def test_commission_month_from_any_series(spark):
    inv = spark.createDataFrame(
        [("i1", "CANCELADA", D(2025, 1, 5), None, Decimal("100.00")), ("i2", None, None, D(2025, 2, 1), None)],
        "conta_azul_id string, status string, data_emissao date, data_competencia date, valor_total decimal(15,2)",
    )
    cats = spark.createDataFrame([("c1", "Repasse centralizado", "DESPESA")], "conta_azul_id string, nome string, tipo string")
    ev = spark.createDataFrame(
        [("e1", "RECEBER", None, None, Decimal("5.00"), D(2025, 3, 3), None, None, "ACQUITTED", '{"pago": 4.50}'),
         ("e2", "PAGAR", None, "c1", Decimal("2.00"), None, D(2025, 3, 9), None, "PENDING", "{}"),
         ("e3", "RECEBER", None, None, Decimal("5.00"), D(2025, 4, 3), None, None, "ACQUITTED", '{"pago": null}')],
        EVENTS,
    )
    out = {r["mes"]: r for r in OF.monthly_commission(inv, ev, cats).collect()}
    assert set(out) == {D(2025, 2, 1), D(2025, 3, 1)}
    assert out[D(2025, 2, 1)]["receita_competencia"] == Decimal("0.00")
    m = out[D(2025, 3, 1)]
    assert (m["receita_caixa"], m["repasse_competencia"], m["comissao_competencia"]) == (
        Decimal("4.50"), Decimal("2.00"), Decimal("-2.00"))
