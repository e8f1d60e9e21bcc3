"""Search queries over profiles, documents, names and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.text import csv_list, render_list
from cutover.operators import search as S
from cutover.operators import vectors as V
from cutover.operators.matches import nearest_in_other
from cutover.operators.reshape import ACTIVE_STATUSES
from cutover.sources.store import TableStore, replace_table, store_for
from cutover.sources.tables import read_table

PROFILE_SEARCH_TERMS = ["tesouraria", "fintech"]
RESUME_SEARCH_TERMS = ["M&A", "são paulo"]
INDUSTRY_VALUES = ["fintech", "seguros"]
FULLTEXT_QUERY = "the thing and then"
FULLTEXT_LANG = "en"
LIMIT = 100


def _not_deleted() -> F.Column:
    return ~F.coalesce(F.col("is_deleted"), F.lit(False))


def active_profile_search(spark: SparkSession, base_dir: str, terms=PROFILE_SEARCH_TERMS, limit: int = LIMIT) -> DataFrame:
    """Active, non-deleted profiles whose titles or industries contain a term; first ``limit`` by id."""
    p = read_table(spark, base_dir, "chief_profiles").select(
        "id", "name", "status", "is_deleted",
        csv_list("all_job_titles").alias("all_job_titles"), csv_list("industries").alias("industries"),
    )
    hits = p.filter(
        F.col("status").isin(ACTIVE_STATUSES)
        & _not_deleted()
        & S.any_term([render_list("all_job_titles"), render_list("industries")], terms)
    )
    return S.first_by_id(hits.select("id", "name", "status", "all_job_titles", "industries"), "id", limit)


def substring_search(spark: SparkSession, base_dir: str, terms=RESUME_SEARCH_TERMS, limit: int = LIMIT) -> DataFrame:
    """Non-deleted profiles whose resume or job titles contain a term; first ``limit`` by id."""
    p = read_table(spark, base_dir, "chief_profiles")
    hits = p.filter(_not_deleted() & S.any_term([F.col("resume_combined"), render_list(csv_list("all_job_titles"))], terms))
    return S.first_by_id(hits.select("id", "name", "status"), "id", limit)


def containment_filter(spark: SparkSession, base_dir: str, values=INDUSTRY_VALUES, mode: str = "all") -> DataFrame:
    """Profiles whose industry list holds all (or any) of the values."""
    p = read_table(spark, base_dir, "chief_profiles").select("id", csv_list("industries").alias("industries"))
    return p.filter(F.coalesce(S.contains_values("industries", values, mode), F.lit(False)))


def search_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """One plain searchable text per profile."""
    p = read_table(spark, base_dir, "chief_profiles")
    parts = [F.col(c) for c in ("name", "all_job_titles", "industries", "headline_html", "resume_combined")]
    return p.select("id", S.search_document(parts, html_parts=(3,)).alias("document"))


def fulltext_search(spark: SparkSession, base_dir: str, query: str = FULLTEXT_QUERY, lang: str = FULLTEXT_LANG) -> DataFrame:
    """Documents of ``lang`` containing every non-stop word of ``query``."""
    tokens = S.query_tokens(query)
    docs = read_table(spark, base_dir, "documents")
    return docs.filter((F.col("lang") == lang) & S.fulltext_filter("text", tokens)).select("doc_id")


def org_trigram_match(spark: SparkSession, base_dir: str, threshold: float = 0.6) -> DataFrame:
    """CRM organisation names matched to accounting customer names by trigram similarity."""
    left = read_table(spark, base_dir, "crm_deals").select("org_name")
    right = read_table(spark, base_dir, "fin_people").select("nome")
    return S.trigram_match(left, right, threshold)


def cosine_topk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k nearest embeddings to the first one by exact cosine distance."""
    vectors = read_table(spark, base_dir, "embeddings")
    return S.cosine_topk(vectors, S.query_vector(vectors), k)


def approx_cosine_topk(spark: SparkSession, base_dir: str, k: int = 10, candidates: int = V.CANDIDATES) -> DataFrame:
    """Near neighbours of the first embedding through one-byte codes, which are stored once per version of the table."""
    vectors = read_table(spark, base_dir, "embeddings")
    codes = V.current_codes(store_for(spark, base_dir, "vectors"), vectors)
    return V.approx_topk(codes, vectors, S.query_vector(vectors), k, candidates)


def refresh_profile_matches(store: TableStore, profiles: DataFrame, jobs: DataFrame, k: int = 10) -> DataFrame:
    """Replace the stored table of each profile's ``k`` most similar job descriptions, found for all profiles at once."""
    found = nearest_in_other(profiles, jobs, k).withColumnsRenamed({"query_id": "chief_id", "other_id": "jd_id"})
    return replace_table(store, "profile_matches", found, found.dtypes)
