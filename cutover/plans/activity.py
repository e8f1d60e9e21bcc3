"""Activity queries over page views and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cutover.operators import activity as A
from cutover.operators import govern as G
from cutover.operators import reshape as R
from cutover.sources.store import replace_table, store_for
from cutover.sources.tables import read_table

ACTIVES_AS_OF = "2025-12-31"

# Page-view columns a consumer may read, in published order.
PAGE_VIEW_COLUMNS = ["chief_id", "startup_id", "path", "event_at", "created_at"]
# Columns the engagement view is allowed to read.
ENGAGEMENT_INPUT = ["chief_id", "path", "event_at", "created_at"]


def rolling_actives_monthly(spark: SparkSession, base_dir: str, as_of=ACTIVES_AS_OF) -> DataFrame:
    """Monthly mean of profiles active on 3+ distinct days in a trailing 31-day window."""
    return A.rolling_actives_monthly(read_table(spark, base_dir, "page_views"), "chief_id", as_of)


def active_share_monthly(spark: SparkSession, base_dir: str, as_of=ACTIVES_AS_OF) -> DataFrame:
    """Monthly mean of active companies and its share of all companies signed up by then."""
    return A.active_share_monthly(read_table(spark, base_dir, "page_views"), read_table(spark, base_dir, "companies"), as_of)


def account_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked accounts and job ads of every company."""
    return R.account_rollup(read_table(spark, base_dir, "companies"), read_table(spark, base_dir, "job_ads"))


def page_view_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute the stored daily traffic summary and replace it whole."""
    fresh = A.page_view_summary(read_table(spark, base_dir, "page_views"))
    return replace_table(store_for(spark, base_dir, "summaries"), "page_view_summary", fresh, fresh.dtypes)


def engagement_refresh(spark: SparkSession, base_dir: str, as_of=ACTIVES_AS_OF) -> DataFrame:
    """Recompute the stored engagement of every profile and replace it whole."""
    tables = [read_table(spark, base_dir, name) for name in ("chief_profiles", "page_views", "audit_versions")]
    fresh = A.profile_engagement(*tables, as_of)
    return replace_table(store_for(spark, base_dir, "summaries"), "profile_engagement", fresh, fresh.dtypes)


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile status changes, from and to, out of the audit log's diffs."""
    return A.status_transitions(read_table(spark, base_dir, "audit_versions"))


def profile_status_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the stored status history of every profile, as periods, and replace it whole."""
    fresh = A.status_periods(status_transitions(spark, base_dir))
    return replace_table(store_for(spark, base_dir, "summaries"), "profile_status_periods", fresh, fresh.dtypes)


def profile_view_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute the stored demand ranking of profiles by page views and replace it whole."""
    fresh = A.view_rankings(read_table(spark, base_dir, "chief_profiles"), read_table(spark, base_dir, "page_views"))
    return replace_table(store_for(spark, base_dir, "summaries"), "profile_view_rankings", fresh, fresh.dtypes)


def transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve most frequent profile status transitions."""
    return A.transition_counts(status_transitions(spark, base_dir))


def version_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile audit rows: item id, event and time only."""
    return A.version_meta(read_table(spark, base_dir, "audit_versions"))


def version_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile audit events by kind."""
    return A.version_event_counts(version_meta(spark, base_dir))


def page_views_allowlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views with only the consumer-readable columns."""
    return G.allowlist_projection(read_table(spark, base_dir, "page_views"), PAGE_VIEW_COLUMNS)


def chief_engagement_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-profile engagement built from the four columns it may read."""
    views = G.allowlist_projection(read_table(spark, base_dir, "page_views"), ENGAGEMENT_INPUT)
    return A.engagement_by_profile(views, "chief_id")


# Declared column types of the stored monthly actives summary.
ACTIVES_SUMMARY = [("month", "string"), ("avg_active_users", "decimal(7,2)")]


def actives_refresh(spark: SparkSession, base_dir: str, as_of=ACTIVES_AS_OF) -> DataFrame:
    """Recompute the stored monthly actives summary and replace it whole."""
    fresh = rolling_actives_monthly(spark, base_dir, as_of)
    return replace_table(store_for(spark, base_dir, "summaries"), "actives_monthly", fresh, ACTIVES_SUMMARY)
