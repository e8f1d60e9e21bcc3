WITH c_chief_profiles AS (SELECT COLUMNS(*)::VARCHAR FROM chief_profiles),
u_chief_profiles AS (UNPIVOT c_chief_profiles ON COLUMNS(*) INTO NAME column_name VALUE v),
c_profile_sources AS (SELECT COLUMNS(*)::VARCHAR FROM profile_sources),
u_profile_sources AS (UNPIVOT c_profile_sources ON COLUMNS(*) INTO NAME column_name VALUE v),
c_crm_deals AS (SELECT COLUMNS(*)::VARCHAR FROM crm_deals),
u_crm_deals AS (UNPIVOT c_crm_deals ON COLUMNS(*) INTO NAME column_name VALUE v),
c_deal_sources AS (SELECT COLUMNS(*)::VARCHAR FROM deal_sources),
u_deal_sources AS (UNPIVOT c_deal_sources ON COLUMNS(*) INTO NAME column_name VALUE v),
c_fin_categories AS (SELECT COLUMNS(*)::VARCHAR FROM fin_categories),
u_fin_categories AS (UNPIVOT c_fin_categories ON COLUMNS(*) INTO NAME column_name VALUE v),
c_fin_people AS (SELECT COLUMNS(*)::VARCHAR FROM fin_people),
u_fin_people AS (UNPIVOT c_fin_people ON COLUMNS(*) INTO NAME column_name VALUE v),
c_fin_contracts AS (SELECT COLUMNS(*)::VARCHAR FROM fin_contracts),
u_fin_contracts AS (UNPIVOT c_fin_contracts ON COLUMNS(*) INTO NAME column_name VALUE v),
c_fin_events AS (SELECT COLUMNS(*)::VARCHAR FROM fin_events),
u_fin_events AS (UNPIVOT c_fin_events ON COLUMNS(*) INTO NAME column_name VALUE v),
c_fin_invoices AS (SELECT COLUMNS(*)::VARCHAR FROM fin_invoices),
u_fin_invoices AS (UNPIVOT c_fin_invoices ON COLUMNS(*) INTO NAME column_name VALUE v),
c_page_views AS (SELECT COLUMNS(*)::VARCHAR FROM page_views),
u_page_views AS (UNPIVOT c_page_views ON COLUMNS(*) INTO NAME column_name VALUE v),
c_audit_versions AS (SELECT COLUMNS(*)::VARCHAR FROM audit_versions),
u_audit_versions AS (UNPIVOT c_audit_versions ON COLUMNS(*) INTO NAME column_name VALUE v),
c_lead_webhooks AS (SELECT COLUMNS(*)::VARCHAR FROM lead_webhooks),
u_lead_webhooks AS (UNPIVOT c_lead_webhooks ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT 'chief_profiles' AS table_name, column_name, (SELECT COUNT(*) FROM chief_profiles) AS row_count,
  (SELECT COUNT(*) FROM chief_profiles) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_chief_profiles GROUP BY column_name
UNION ALL
SELECT 'profile_sources' AS table_name, column_name, (SELECT COUNT(*) FROM profile_sources) AS row_count,
  (SELECT COUNT(*) FROM profile_sources) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_profile_sources GROUP BY column_name
UNION ALL
SELECT 'crm_deals' AS table_name, column_name, (SELECT COUNT(*) FROM crm_deals) AS row_count,
  (SELECT COUNT(*) FROM crm_deals) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_crm_deals GROUP BY column_name
UNION ALL
SELECT 'deal_sources' AS table_name, column_name, (SELECT COUNT(*) FROM deal_sources) AS row_count,
  (SELECT COUNT(*) FROM deal_sources) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_deal_sources GROUP BY column_name
UNION ALL
SELECT 'fin_categories' AS table_name, column_name, (SELECT COUNT(*) FROM fin_categories) AS row_count,
  (SELECT COUNT(*) FROM fin_categories) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_fin_categories GROUP BY column_name
UNION ALL
SELECT 'fin_people' AS table_name, column_name, (SELECT COUNT(*) FROM fin_people) AS row_count,
  (SELECT COUNT(*) FROM fin_people) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_fin_people GROUP BY column_name
UNION ALL
SELECT 'fin_contracts' AS table_name, column_name, (SELECT COUNT(*) FROM fin_contracts) AS row_count,
  (SELECT COUNT(*) FROM fin_contracts) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_fin_contracts GROUP BY column_name
UNION ALL
SELECT 'fin_events' AS table_name, column_name, (SELECT COUNT(*) FROM fin_events) AS row_count,
  (SELECT COUNT(*) FROM fin_events) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_fin_events GROUP BY column_name
UNION ALL
SELECT 'fin_invoices' AS table_name, column_name, (SELECT COUNT(*) FROM fin_invoices) AS row_count,
  (SELECT COUNT(*) FROM fin_invoices) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_fin_invoices GROUP BY column_name
UNION ALL
SELECT 'page_views' AS table_name, column_name, (SELECT COUNT(*) FROM page_views) AS row_count,
  (SELECT COUNT(*) FROM page_views) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_page_views GROUP BY column_name
UNION ALL
SELECT 'audit_versions' AS table_name, column_name, (SELECT COUNT(*) FROM audit_versions) AS row_count,
  (SELECT COUNT(*) FROM audit_versions) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_audit_versions GROUP BY column_name
UNION ALL
SELECT 'lead_webhooks' AS table_name, column_name, (SELECT COUNT(*) FROM lead_webhooks) AS row_count,
  (SELECT COUNT(*) FROM lead_webhooks) - COUNT(v) AS null_count, COUNT(DISTINCT v) AS distinct_count
FROM u_lead_webhooks GROUP BY column_name
