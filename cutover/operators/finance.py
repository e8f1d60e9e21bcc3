"""Finance views over the accounting mirror: revenue, payouts, commission, volume, aging.

Amounts stay decimal end to end (sums widen to decimal(38,2)); JSON money is
read as decimal, never through a double. Monthly series are built from one
scan of each table and aggregated by month before anything is joined, so the
only joins left are against small per-month or per-key tables.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions import finance as FN
from cutover.session import checkpoint_dir

MONEY = FN.MONEY


def _d(as_of) -> F.Column:
    if isinstance(as_of, str):
        as_of = datetime.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def _people(people: DataFrame, prefix: str) -> DataFrame:
    return people.select(
        F.col("conta_azul_id").alias(f"{prefix}_uuid"),
        F.col("nome").alias(f"{prefix}_nome"),
        F.col("documento").alias(f"{prefix}_documento"),
    )


def classify_categories(categories: DataFrame) -> DataFrame:
    """Each category with its class: 'descentralizado', 'centralizado' or 'outros'."""
    return categories.select("conta_azul_id", "nome", "tipo", FN.category_class("nome").alias("classificacao"))


def _classified_events(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Events with the class of their category; unknown or NULL categories drop out."""
    cats = classify_categories(categories).select(
        F.col("conta_azul_id").alias("_cat_id"),
        F.col("nome").alias("_cat_nome"),
        F.col("classificacao").alias("_cat_class"),
    )
    return events.join(cats, events["categoria_uuid"] == cats["_cat_id"], "inner")


def gold_customers(contracts: DataFrame, people: DataFrame, invoices: DataFrame, as_of) -> DataFrame:
    """Active recurring contracts billing within three months, flagged if invoiced in the last 30 days."""
    day = _d(as_of)
    c = contracts.select(
        "conta_azul_id",
        "numero",
        "status",
        "cliente_uuid",
        "cliente_nome",
        "valor_recorrente",
        FN.json_date("raw_payload", "data_proxima_emissao").alias("proxima_emissao"),
        FN.json_date("raw_payload", "data_proximo_vencimento").alias("proximo_vencimento"),
        FN.json_date("raw_payload", "data_ultima_emissao").alias("ultima_emissao"),
    ).filter(
        (F.upper(F.coalesce(F.col("status"), F.lit(""))) == "ATIVO")
        & (F.coalesce(F.col("valor_recorrente"), F.lit(0)) > 0)
        & F.col("proxima_emissao").between(day, F.add_months(day, 3))
    )
    recent = (
        invoices.filter(F.col("contrato_uuid").isNotNull() & (FN.invoice_date() >= F.date_sub(day, 30)))
        .select(F.col("contrato_uuid").alias("_ct"))
        .distinct()
        .withColumn("_recent", F.lit(True))
    )
    p = _people(people, "_p")
    out = c.join(p, c["cliente_uuid"] == p["_p_uuid"], "left").join(recent, F.col("conta_azul_id") == F.col("_ct"), "left")
    return out.select(
        F.col("conta_azul_id").alias("contrato_id"),
        F.col("numero").alias("contrato_numero"),
        "cliente_uuid",
        "cliente_nome",
        F.col("_p_documento").alias("cliente_documento"),
        "valor_recorrente",
        "proxima_emissao",
        "proximo_vencimento",
        "ultima_emissao",
        F.coalesce(F.col("_recent"), F.lit(False)).alias("nf_ciclo_atual"),
    )


def _monthly(parts: DataFrame, series: list[str]) -> DataFrame:
    """Sum tagged rows per month; a month present in no series row is absent."""
    agg = parts.groupBy("mes").agg(
        *[F.sum(F.col(s)).alias(s) for s in series],
    )
    return agg.select("mes", *[F.coalesce(F.col(s), _zero()).cast(MONEY).alias(s) for s in series])


def _invoice_revenue(invoices: DataFrame, column: str) -> DataFrame:
    """Valid dated invoices as (mes, amount) rows in ``column``."""
    return invoices.filter(FN.invoice_valid() & FN.invoice_date().isNotNull()).select(
        FN.month_start(FN.invoice_date()).alias("mes"),
        F.coalesce(F.col("valor_total").cast(MONEY), _zero()).alias(column),
    )


def monthly_commission(invoices: DataFrame, events: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly revenue, centralised payouts and commission, on accrual and on cash basis."""
    series = ["receita_competencia", "repasse_competencia", "receita_caixa", "repasse_caixa"]
    inv = _invoice_revenue(invoices, "receita_competencia")
    inv = inv.select("mes", *[F.col(s) if s == "receita_competencia" else _zero().alias(s) for s in series])

    ev = events.select(
        "tipo", "status", "categoria_uuid", "valor", "data_competencia", "data_vencimento",
        FN.json_money("raw_payload", "pago").alias("_pago"),
    )
    # Events of any category: cash receipts. Events of a centralised category: payouts.
    central = classify_categories(categories).filter(F.col("classificacao") == "centralizado")
    cats = central.select(F.col("conta_azul_id").alias("_cat_id"), F.lit(True).alias("_central"))
    ev = ev.join(cats, ev["categoria_uuid"] == cats["_cat_id"], "left")
    central = F.coalesce(F.col("_central"), F.lit(False))
    pagar = F.col("tipo") == "PAGAR"
    acquitted = F.col("status") == "ACQUITTED"
    accrual_date = FN.event_date()
    cash_ok = acquitted & F.col("data_competencia").isNotNull() & F.col("_pago").isNotNull()
    accrual = F.struct(
        FN.month_start(accrual_date).alias("mes"),
        _zero().alias("receita_competencia"),
        F.coalesce(F.col("valor").cast(MONEY), _zero()).alias("repasse_competencia"),
        _zero().alias("receita_caixa"),
        _zero().alias("repasse_caixa"),
    )
    cash = F.struct(
        FN.month_start(F.col("data_competencia")).alias("mes"),
        _zero().alias("receita_competencia"),
        _zero().alias("repasse_competencia"),
        F.when(F.col("tipo") == "RECEBER", F.col("_pago")).otherwise(_zero()).alias("receita_caixa"),
        F.when(pagar, F.col("_pago")).otherwise(_zero()).alias("repasse_caixa"),
    )
    tagged = F.filter(
        F.array(
            F.when(pagar & central & accrual_date.isNotNull(), accrual),
            F.when(cash_ok & ((F.col("tipo") == "RECEBER") | (pagar & central)), cash),
        ),
        lambda x: x.isNotNull(),
    )
    ev_rows = ev.select(F.inline(tagged))
    m = _monthly(inv.unionByName(ev_rows), series)
    return m.select(
        "mes",
        "receita_competencia",
        "repasse_competencia",
        (F.col("receita_competencia") - F.col("repasse_competencia")).cast(MONEY).alias("comissao_competencia"),
        "receita_caixa",
        "repasse_caixa",
        (F.col("receita_caixa") - F.col("repasse_caixa")).cast(MONEY).alias("comissao_caixa"),
    )


def contract_ltv(contracts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Billed total, invoice count and first and last invoice date per contract (valid invoices)."""
    per = (
        invoices.filter(FN.invoice_valid() & F.col("contrato_uuid").isNotNull())
        .groupBy(F.col("contrato_uuid").alias("_ct"))
        .agg(
            F.sum("valor_total").alias("_fat"),
            F.count(F.lit(1)).alias("_n"),
            F.min(FN.invoice_date()).alias("_first"),
            F.max(FN.invoice_date()).alias("_last"),
        )
    )
    out = contracts.join(per, contracts["conta_azul_id"] == per["_ct"], "left")
    return out.select(
        F.col("conta_azul_id").alias("contrato_id"),
        F.col("numero").alias("contrato_numero"),
        "cliente_uuid",
        "cliente_nome",
        "data_inicio",
        "data_fim",
        F.col("valor_total").alias("valor_contrato"),
        "valor_recorrente",
        F.coalesce(F.col("_fat").cast(MONEY), _zero()).alias("faturamento_realizado"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("qtd_nfs"),
        F.col("_first").alias("primeira_nf"),
        F.col("_last").alias("ultima_nf"),
    )


AGING_BUCKETS = [(30, "0-30"), (60, "31-60"), (90, "61-90")]
AGING_LAST = "90+"


def receivables_aging(events: DataFrame, people: DataFrame, as_of) -> DataFrame:
    """Overdue receivables with open amount, days late and aging bucket."""
    day = _d(as_of)
    ev = events.filter(
        (F.col("tipo") == "RECEBER") & (F.col("status") == "OVERDUE") & F.col("data_vencimento").isNotNull()
    ).select(
        "conta_azul_id",
        "pessoa_uuid",
        "descricao",
        "valor",
        "data_vencimento",
        F.coalesce(FN.json_money("raw_payload", "pago"), _zero()).alias("valor_pago"),
        F.coalesce(FN.json_money("raw_payload", "nao_pago"), F.col("valor").cast(MONEY)).alias("valor_aberto"),
    ).filter(F.col("valor_aberto") > 0)
    bucket = None
    for days, label in AGING_BUCKETS:
        cond = F.col("data_vencimento") >= F.date_sub(day, days)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    bucket = bucket.otherwise(F.lit(AGING_LAST))
    p = _people(people, "_p")
    out = ev.join(p, ev["pessoa_uuid"] == p["_p_uuid"], "left")
    return out.select(
        F.col("conta_azul_id").alias("evento_id"),
        F.lit(None).cast("string").alias("parcela_id"),
        F.lit(None).cast("string").alias("venda_id"),
        "pessoa_uuid",
        F.col("_p_nome").alias("cliente_nome"),
        F.col("_p_documento").alias("cliente_documento"),
        "descricao",
        F.col("valor").alias("valor_evento"),
        F.col("valor_pago").cast(MONEY).alias("valor_pago"),
        F.col("valor_aberto").cast(MONEY).alias("valor_aberto"),
        "data_vencimento",
        F.datediff(day, F.col("data_vencimento")).cast("int").alias("dias_atraso"),
        bucket.alias("faixa_aging"),
    )


def active_mrr(contracts: DataFrame, as_of) -> DataFrame:
    """Contracts producing recurring revenue on ``as_of`` (listed, not summed)."""
    day = _d(as_of)
    return contracts.filter(
        (F.coalesce(F.col("valor_recorrente"), F.lit(0)) > 0)
        & (F.col("data_fim").isNull() | (F.col("data_fim") >= day))
        & ~F.coalesce(F.upper(F.col("status")), F.lit("")).isin(FN.ENDED_CONTRACT_STATUSES)
    ).select(
        F.col("conta_azul_id").alias("contrato_id"),
        F.col("numero").alias("contrato_numero"),
        "cliente_uuid",
        "cliente_nome",
        "periodicidade",
        "data_inicio",
        "data_fim",
        "valor_recorrente",
        "status",
    )


def monthly_payouts(events: DataFrame, categories: DataFrame, people: DataFrame) -> DataFrame:
    """Payout sum and count per month, payee and classified category.

    Events are aggregated by (month, payee id, category id) before the payee
    names are joined, so a payee holding many events adds one row to the join.
    """
    ev = _classified_events(
        events.filter((F.col("tipo") == "PAGAR") & FN.event_date().isNotNull()), categories
    ).filter(F.col("_cat_class").isin("centralizado", "descentralizado"))
    agg = ev.groupBy(
        FN.month_start(FN.event_date()).alias("mes"), "pessoa_uuid", "_cat_nome", "_cat_class"
    ).agg(F.sum("valor").alias("_total"), F.count(F.lit(1)).alias("qtd_eventos"))
    p = _people(people, "_p")
    out = agg.join(p, agg["pessoa_uuid"] == p["_p_uuid"], "left")
    return out.select(
        "mes",
        "pessoa_uuid",
        F.col("_p_nome").alias("chief_nome"),
        F.col("_p_documento").alias("chief_documento"),
        F.col("_cat_nome").alias("categoria_nome"),
        F.col("_cat_class").alias("categoria_classificacao"),
        F.col("_total").cast(MONEY).alias("valor_total"),
        F.col("qtd_eventos").cast("bigint").alias("qtd_eventos"),
    )


def monthly_tpv(invoices: DataFrame, events: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly payment volume: valid invoiced revenue plus decentralised payables."""
    series = ["receita_centralizada", "valor_descentralizado"]
    inv = _invoice_revenue(invoices, "receita_centralizada").withColumn("valor_descentralizado", _zero())
    ev = _classified_events(
        events.filter((F.col("tipo") == "PAGAR") & FN.event_date().isNotNull()), categories
    ).filter(F.col("_cat_class") == "descentralizado")
    ev_rows = ev.select(
        FN.month_start(FN.event_date()).alias("mes"),
        _zero().alias("receita_centralizada"),
        F.coalesce(F.col("valor").cast(MONEY), _zero()).alias("valor_descentralizado"),
    )
    m = _monthly(inv.unionByName(ev_rows), series)
    return m.withColumn(
        "tpv_total", (F.col("receita_centralizada") + F.col("valor_descentralizado")).cast(MONEY)
    )


def category_ancestors(categories: DataFrame) -> DataFrame:
    """``(category, ancestor)`` for each category itself and all above it, each once, rings included.

    Every round doubles the number of levels reached, until nothing new turns up.
    """
    ids = categories.select(F.col("conta_azul_id").alias("category")).distinct()
    up = categories.select(F.col("conta_azul_id").alias("category"), F.col("categoria_pai").alias("ancestor")).join(
        ids.select(F.col("category").alias("ancestor")), "ancestor", "left_semi"
    )
    checkpoint_dir(categories.sparkSession)
    found, size = up.select("category", "ancestor").unionByName(ids.withColumn("ancestor", F.col("category"))).distinct(), 0
    while True:
        found = found.checkpoint()
        if (now := found.count()) == size:
            return found
        size = now
        higher = found.select(F.col("category").alias("middle"), F.col("ancestor").alias("top"))
        found = found.join(higher, F.col("ancestor") == F.col("middle")).select("category", F.col("top").alias("ancestor")).distinct()


def income_statement_monthly(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Receivables, payables and their difference per month and category, subcategories included.

    Events without a known category form one group, whose category is NULL. Events are summed up per
    month and category before they are added to the categories above.
    """
    known = events.filter(F.col("tipo").isin("RECEBER", "PAGAR") & FN.event_date().isNotNull())
    amount = lambda tipo: F.sum(F.when(F.col("tipo") == tipo, F.col("valor"))).alias(tipo)
    sums = known.groupBy(FN.month_start(FN.event_date()).alias("mes"), F.col("categoria_uuid").alias("category")).agg(amount("RECEBER"), amount("PAGAR"))
    total = lambda tipo: F.coalesce(F.sum(tipo), F.lit(0)).cast("decimal(38,2)")
    rows = sums.join(category_ancestors(categories), "category", "left").groupBy("mes", F.col("ancestor").alias("categoria_uuid"))
    names = categories.groupBy(F.col("conta_azul_id").alias("categoria_uuid")).agg(F.min("nome").alias("categoria_nome"))
    rows = rows.agg(total("RECEBER").alias("receber"), total("PAGAR").alias("pagar")).join(names, "categoria_uuid", "left")
    result = (F.col("receber") - F.col("pagar")).cast("decimal(38,2)").alias("resultado")
    return rows.select("mes", "categoria_uuid", "categoria_nome", "receber", "pagar", result)


RATE = "decimal(38,4)"


def monthly_take_rate(tpv: DataFrame, commission: DataFrame, as_of) -> DataFrame:
    """Accrual commission over payment volume for months before ``as_of``'s month.

    Both sides have one row per month, so the join is between small tables.
    The operands are narrowed to decimal(20,2) first: Spark then divides to 18
    places, and rounding that to 4 places equals rounding the exact quotient.
    """
    day = _d(as_of)
    t = tpv.filter(F.col("mes") < F.trunc(day, "month")).select("mes", "tpv_total")
    c = commission.select(F.col("mes").alias("_mes"), "comissao_competencia")
    out = t.join(c, t["mes"] == c["_mes"], "left")
    rate = F.when(
        (F.col("tpv_total") > 0) & F.col("comissao_competencia").isNotNull(),
        F.round(
            F.col("comissao_competencia").cast("decimal(20,2)") / F.col("tpv_total").cast("decimal(20,2)"), 4
        ),
    )
    return out.select("mes", "tpv_total", "comissao_competencia", rate.cast(RATE).alias("take_rate"))


def customer_revenue_12m(invoices: DataFrame, people: DataFrame, as_of) -> DataFrame:
    """Revenue per customer from valid invoices dated in the trailing year (no upper bound)."""
    day = _d(as_of)
    per = (
        invoices.filter(
            FN.invoice_valid()
            & F.col("cliente_uuid").isNotNull()
            & (FN.invoice_date() >= F.add_months(day, -12))
        )
        .groupBy("cliente_uuid")
        .agg(
            F.sum("valor_total").alias("_rev"),
            F.count(F.lit(1)).alias("qtd_nfs"),
            F.min(FN.invoice_date()).alias("primeira_nf"),
            F.max(FN.invoice_date()).alias("ultima_nf"),
        )
    )
    p = _people(people, "_p")
    out = per.join(p, per["cliente_uuid"] == p["_p_uuid"], "left")
    return out.select(
        "cliente_uuid",
        F.col("_p_nome").alias("cliente_nome"),
        F.col("_p_documento").alias("cliente_documento"),
        F.col("_rev").cast(MONEY).alias("receita_12m"),
        F.col("qtd_nfs").cast("bigint").alias("qtd_nfs"),
        "primeira_nf",
        "ultima_nf",
    )
