"""Accounting-mirror rules: invoice validity, business dates, category classes, JSON fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutover.functions.keys import as_col

# Invoice statuses that void an invoice; compared case-sensitively, NULL is valid.
VOID_INVOICE_STATUSES = [
    "CANCELADA",
    "CANCELLED",
    "INUTILIZADA",
    "INUTILIZED",
    "REJEITADA",
    "REJECTED",
    "NEGADA",
    "NEGATED",
]

# Contract statuses (upper-cased) that stop recurring revenue.
ENDED_CONTRACT_STATUSES = ["CANCELADO", "CANCELLED", "ENCERRADO", "FINALIZADO", "INATIVO"]

# Category classification by name, ignoring case; the first rule that matches wins.
# The decentralised rule must come first because 'descentralizado' contains 'centraliz'.
CATEGORY_RULES = [
    ("descentralizado", r"descentraliz|fora.*sistema|extra.*conta"),
    ("centralizado", r"centraliz|repasse.*chief|chief.*centraliz"),
]
CATEGORY_DEFAULT = "outros"

MONEY = "decimal(38,2)"


def invoice_valid(status="status") -> Column:
    return ~F.coalesce(as_col(status), F.lit("")).isin(VOID_INVOICE_STATUSES)


def invoice_date() -> Column:
    return F.coalesce(F.col("data_competencia"), F.col("data_emissao"))


def event_date() -> Column:
    return F.coalesce(F.col("data_competencia"), F.col("data_vencimento"))


def month_start(c) -> Column:
    return F.trunc(as_col(c), "month")


def category_class(name="nome") -> Column:
    """'descentralizado', 'centralizado' or 'outros' by ordered regex rules.

    ``(?isu)``: case folding covers non-ASCII letters, and '.' spans newlines.
    """
    c = as_col(name)
    expr = None
    for label, pattern in CATEGORY_RULES:
        cond = c.rlike(f"(?isu){pattern}")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(CATEGORY_DEFAULT))


def json_money(payload, key: str) -> Column:
    """A JSON number read exactly as decimal(38,2); NULL for JSON null, a missing key or bad JSON."""
    return F.try_variant_get(F.try_parse_json(as_col(payload)), f"$.{key}", MONEY)


def json_date(payload, key: str) -> Column:
    """A 'YYYY-MM-DD' JSON text field as a date; empty text, a missing key or NULL give NULL."""
    text = F.get_json_object(as_col(payload), f"$.{key}")
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")
