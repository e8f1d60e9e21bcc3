SELECT 'chief_profiles' AS table_name, 'id' AS id_column, COALESCE(MAX(id), 0) + 1 AS next_id FROM chief_profiles
UNION ALL SELECT 'crm_deals', 'id', COALESCE(MAX(id), 0) + 1 FROM crm_deals
UNION ALL SELECT 'page_views', 'id', COALESCE(MAX(id), 0) + 1 FROM page_views
UNION ALL SELECT 'audit_versions', 'id', COALESCE(MAX(id), 0) + 1 FROM audit_versions
UNION ALL SELECT 'lead_webhooks', 'inbox_id', COALESCE(MAX(inbox_id), 0) + 1 FROM lead_webhooks
