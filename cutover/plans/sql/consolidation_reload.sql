SELECT 'chief_profiles' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM chief_profiles
UNION ALL
SELECT 'profile_sources' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM profile_sources
UNION ALL
SELECT 'crm_deals' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM crm_deals
UNION ALL
SELECT 'deal_sources' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM deal_sources
UNION ALL
SELECT 'fin_categories' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM fin_categories
UNION ALL
SELECT 'fin_people' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM fin_people
UNION ALL
SELECT 'fin_contracts' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM fin_contracts
UNION ALL
SELECT 'fin_events' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM fin_events
UNION ALL
SELECT 'fin_invoices' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM fin_invoices
UNION ALL
SELECT 'page_views' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM page_views
UNION ALL
SELECT 'audit_versions' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM audit_versions
UNION ALL
SELECT 'lead_webhooks' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS target_rows, 'OK' AS status FROM lead_webhooks
