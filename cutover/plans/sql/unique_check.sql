SELECT 'chief_profiles' AS table_name, 'id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT id, COUNT(*) AS n FROM chief_profiles WHERE id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'crm_deals' AS table_name, 'id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT id, COUNT(*) AS n FROM crm_deals WHERE id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'crm_deals' AS table_name, 'pipedrive_id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT pipedrive_id, COUNT(*) AS n FROM crm_deals WHERE pipedrive_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'deal_sources' AS table_name, 'id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT id, COUNT(*) AS n FROM deal_sources WHERE id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'page_views' AS table_name, 'id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT id, COUNT(*) AS n FROM page_views WHERE id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'audit_versions' AS table_name, 'id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT id, COUNT(*) AS n FROM audit_versions WHERE id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'fin_categories' AS table_name, 'conta_azul_id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT conta_azul_id, COUNT(*) AS n FROM fin_categories WHERE conta_azul_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'fin_people' AS table_name, 'conta_azul_id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT conta_azul_id, COUNT(*) AS n FROM fin_people WHERE conta_azul_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'fin_contracts' AS table_name, 'conta_azul_id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT conta_azul_id, COUNT(*) AS n FROM fin_contracts WHERE conta_azul_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'fin_events' AS table_name, 'conta_azul_id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT conta_azul_id, COUNT(*) AS n FROM fin_events WHERE conta_azul_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'fin_invoices' AS table_name, 'conta_azul_id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT conta_azul_id, COUNT(*) AS n FROM fin_invoices WHERE conta_azul_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'profile_sources' AS table_name, 'source_name,id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT source_name, id, COUNT(*) AS n FROM profile_sources WHERE source_name IS NOT NULL AND id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'lead_webhooks' AS table_name, 'inbox_id' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT inbox_id, COUNT(*) AS n FROM lead_webhooks WHERE inbox_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
UNION ALL
SELECT 'lead_webhooks' AS table_name, 'kind,cnpj,person_name,received_at' AS key_columns, COUNT(*) AS violating_keys, COALESCE(SUM(n - 1), 0) AS excess_rows
FROM (SELECT kind, cnpj, person_name, received_at, COUNT(*) AS n FROM lead_webhooks WHERE kind IS NOT NULL AND cnpj IS NOT NULL AND person_name IS NOT NULL AND received_at IS NOT NULL AND kind = 'mql_candidate' GROUP BY ALL HAVING COUNT(*) > 1)
