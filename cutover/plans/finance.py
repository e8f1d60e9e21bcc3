"""Finance queries over the accounting-mirror tables (``fin_*``).

Dates that the views compare with "today" are explicit ``as_of`` arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions import finance as FN
from cutover.operators import finance as OF
from cutover.operators import reshape as R
from cutover.sources.tables import read_table
from cutover.sources.tables import source_scan as scan

AS_OF = "2025-09-30"


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def classify_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accounting category labelled decentralised, centralised or other."""
    return OF.classify_categories(_t(spark, base_dir, "fin_categories"))


def gold_customers(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Active recurring contracts due to bill within three months of ``as_of``."""
    return OF.gold_customers(
        _t(spark, base_dir, "fin_contracts"), _t(spark, base_dir, "fin_people"), _t(spark, base_dir, "fin_invoices"), as_of
    )


def monthly_commission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue, payouts and commission, accrual and cash."""
    return OF.monthly_commission(
        _t(spark, base_dir, "fin_invoices"), _t(spark, base_dir, "fin_events"), _t(spark, base_dir, "fin_categories")
    )


def contract_ltv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed total and invoice span of every contract."""
    return OF.contract_ltv(_t(spark, base_dir, "fin_contracts"), _t(spark, base_dir, "fin_invoices"))


def receivables_aging(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Overdue receivables with open amount and aging bucket as of ``as_of``."""
    return OF.receivables_aging(_t(spark, base_dir, "fin_events"), _t(spark, base_dir, "fin_people"), as_of)


def active_mrr(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Contracts producing recurring revenue on ``as_of``."""
    return OF.active_mrr(_t(spark, base_dir, "fin_contracts"), as_of)


def monthly_payouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payouts per month, payee and classified category."""
    return OF.monthly_payouts(
        _t(spark, base_dir, "fin_events"), _t(spark, base_dir, "fin_categories"), _t(spark, base_dir, "fin_people")
    )


def monthly_tpv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly total payment volume."""
    return OF.monthly_tpv(
        _t(spark, base_dir, "fin_invoices"), _t(spark, base_dir, "fin_events"), _t(spark, base_dir, "fin_categories")
    )


def monthly_take_rate(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Monthly commission over volume for months closed before ``as_of``."""
    return OF.monthly_take_rate(monthly_tpv(spark, base_dir), monthly_commission(spark, base_dir), as_of)


def customer_revenue_12m(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Revenue per customer in the year up to ``as_of``."""
    return OF.customer_revenue_12m(_t(spark, base_dir, "fin_invoices"), _t(spark, base_dir, "fin_people"), as_of)


def contract_invoices_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contract with its invoices folded into one array ordered by date."""
    contracts = _t(spark, base_dir, "fin_contracts").select(
        F.col("conta_azul_id").alias("contrato_id"), "numero"
    )
    invoices = _t(spark, base_dir, "fin_invoices")
    element = {
        "conta_azul_id": F.col("conta_azul_id"),
        "status": F.col("status"),
        "data": FN.invoice_date(),
        "valor_total": F.col("valor_total"),
    }
    return R.nest_children(
        contracts,
        invoices,
        "contrato_id",
        "contrato_uuid",
        element,
        [("data", True), ("conta_azul_id", False)],
        array_name="invoices",
        count_name="invoice_count",
    ).select("contrato_id", "numero", "invoice_count", "invoices")


# Declared columns of the financial-event source, in order.
EVENT_COLUMNS = (
    "conta_azul_id string, tipo string, pessoa_uuid string, categoria_uuid string, valor decimal(15,2), "
    "data_competencia date, data_vencimento date, status string, raw_payload string"
)


def source_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Financial events read with their declared column list and types."""
    return scan(_t(spark, base_dir, "fin_events"), EVENT_COLUMNS)


def income_statement_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly receivables, payables and result of each category with its subcategories."""
    return OF.income_statement_monthly(read_table(spark, base_dir, "fin_events"), read_table(spark, base_dir, "fin_categories"))
