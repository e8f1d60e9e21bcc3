SELECT 'page_views' AS table_name, 'chief_id' AS column_name, CAST(id AS VARCHAR) AS row_id, CAST(chief_id AS VARCHAR) AS value
FROM page_views WHERE chief_id IS NOT NULL AND chief_id NOT IN (SELECT id FROM chief_profiles)
UNION ALL
SELECT 'lead_webhooks', 'deal_id', CAST(inbox_id AS VARCHAR), CAST(deal_id AS VARCHAR)
FROM lead_webhooks WHERE deal_id IS NOT NULL AND deal_id NOT IN (SELECT pipedrive_id FROM crm_deals)
