"""CRM deal merge and the lead score.

``deal_sources`` rows update four columns of the ``crm_deals`` row whose
business key ``pipedrive_id`` equals their ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.operators import leads as L
from cutover.operators import merge as M
from cutover.operators import reshape as R
from cutover.sources.store import TableStore, store_for
from cutover.sources.tables import read_table

# Columns the deal merge overwrites; three hold JSON text and are copied as stored.
DEAL_MERGE_COLUMNS = ["notes", "files", "origem_oportunidade", "utm_source"]


def merge_deals(deals: DataFrame, sources: DataFrame, check: bool = True) -> DataFrame:
    return M.merge_update(deals, sources, "pipedrive_id", "id", DEAL_MERGE_COLUMNS, check)


def deal_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """``crm_deals`` with notes, files, origin and UTM source taken from matched source rows, as a new published version."""
    deals, sources = read_table(spark, base_dir, "crm_deals"), read_table(spark, base_dir, "deal_sources")
    return run_deal_merge(store_for(spark, base_dir, "merges"), deals, sources)


def run_deal_merge(store: TableStore, deals: DataFrame, sources: DataFrame) -> DataFrame:
    """The whole merge job: merge, report, check, publish."""
    merged = merge_deals(deals, sources)
    accounting = M.merge_accounting("pipedrive_id", deals, deal_source_keys(sources))
    return M.publish_merge(store, store.begin(), "crm_deals", merged, accounting, deal_fidelity(merged, sources))


def deal_source_keys(sources: DataFrame) -> DataFrame:
    return sources.select(F.col("id").alias("_key"))


def merge_accounting_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source keys, matched keys and discarded keys of the deal merge."""
    deals = read_table(spark, base_dir, "crm_deals")
    keys = deal_source_keys(read_table(spark, base_dir, "deal_sources"))
    return M.merge_accounting("pipedrive_id", deals, keys)


def deal_discarded_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal-source rows whose id matches no CRM deal's business key, as the deal merge skips them."""
    deals = read_table(spark, base_dir, "crm_deals").select(F.col("pipedrive_id").alias("_key"))
    sources = read_table(spark, base_dir, "deal_sources")
    missed = sources.join(deals, sources["id"] == deals["_key"], "left_anti")
    return missed.select("id", "title", "updated_at")


def deal_fidelity(merged: DataFrame, sources: DataFrame) -> DataFrame:
    return M.merge_fidelity(merged, sources, "pipedrive_id", "id", DEAL_MERGE_COLUMNS)


def merge_fidelity_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched deals whose four merged columns differ from their source row."""
    sources = read_table(spark, base_dir, "deal_sources")
    merged = merge_deals(read_table(spark, base_dir, "crm_deals"), sources)
    return deal_fidelity(merged, sources)


def email_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each deal contact's e-mail labelled none, personal or corporate."""
    return L.email_class(read_table(spark, base_dir, "crm_deals"))


def phone_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each deal contact's phone with its validity after normalisation."""
    return L.phone_valid(read_table(spark, base_dir, "crm_deals"))


def lead_quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 0-100 lead score of every deal with its six components."""
    return L.lead_quality_score(read_table(spark, base_dir, "crm_deals"))


def deal_lead_scores_after_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lead score computed on deals after the deal merge."""
    return L.lead_quality_score(merge_deals(read_table(spark, base_dir, "crm_deals"), read_table(spark, base_dir, "deal_sources")))


def deal_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deals under their business key, with note and file counts."""
    return R.deal_projection(read_table(spark, base_dir, "crm_deals"))
