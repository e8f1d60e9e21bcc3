"""Physical plans: no cartesian products, no nested-loop joins, no Python UDFs, pruned scans."""

import re

import pytest

from cutover.plans import activity, deals, finance, integrity, monitoring, profiles, search

QUERIES = [
    profiles.priority_union, profiles.dedup_by_priority, profiles.safe_key_cast, profiles.enrichment_merge,
    profiles.merge_accounting_profiles, profiles.merge_fidelity_profiles, profiles.profile_update_where,
    profiles.add_enrichment_columns, profiles.align_to_target, profiles.active_profiles,
    deals.deal_merge, deals.merge_accounting_deals, deals.merge_fidelity_deals, deals.email_class,
    deals.phone_valid, deals.lead_quality_score, deals.deal_lead_scores_after_merge, deals.deal_projection,
    finance.classify_categories, finance.gold_customers, finance.monthly_commission, finance.contract_ltv,
    finance.receivables_aging, finance.active_mrr, finance.monthly_payouts, finance.monthly_tpv,
    finance.income_statement_monthly, activity.profile_status_periods, activity.profile_view_rankings,
    profiles.duplicate_profile_alert, profiles.merge_source_conflicts, integrity.reload_reference_gate,
    finance.monthly_take_rate, finance.customer_revenue_12m, finance.contract_invoices_nested, finance.source_scan,
    activity.rolling_actives_monthly, activity.status_transitions, activity.transition_counts,
    activity.version_meta, activity.version_event_counts, activity.page_views_allowlist,
    activity.chief_engagement_views, activity.active_share_monthly, activity.account_rollup, activity.page_view_summary,
    activity.engagement_refresh, monitoring.top_statements, monitoring.session_activity, monitoring.connection_summary,
    integrity.key_high_water, integrity.orphan_audit, integrity.unique_check,
    integrity.row_constraint_check, integrity.fk_check, integrity.table_stats,
    
    search.active_profile_search, search.substring_search, search.containment_filter, search.search_document,
    search.fulltext_search, search.org_trigram_match, search.cosine_topk,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_plan_has_no_forbidden_nodes(spark, data_dir, query):
    plan = plan_of(query(spark, data_dir))
    for node in FORBIDDEN:
        assert node not in plan, f"{query.__name__} plans a {node}"


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_projection_reaches_the_scan(spark, data_dir):
    schemas = read_schemas(plan_of(activity.page_views_allowlist(spark, data_dir)))
    assert schemas and all(s.count(":") == 5 for s in schemas), schemas
    schemas = read_schemas(plan_of(activity.chief_engagement_views(spark, data_dir)))
    assert all("user_agent" not in s and "cookie" not in s for s in schemas), schemas


def test_filters_are_pushed(spark, data_dir):
    plan = plan_of(search.fulltext_search(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(lang,en\)", plan), plan
    plan = plan_of(activity.rolling_actives_monthly(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(created_at", plan)
