WITH u AS (
  SELECT 'chief_profiles' AS table_name, 'id' AS column_name, COUNT(*) FILTER (WHERE n > 1) AS bad, SUM(n) AS total FROM (SELECT id, COUNT(*) n FROM chief_profiles WHERE id IS NOT NULL GROUP BY 1)
  UNION ALL SELECT 'crm_deals', 'id', COUNT(*) FILTER (WHERE n > 1), SUM(n) FROM (SELECT id, COUNT(*) n FROM crm_deals WHERE id IS NOT NULL GROUP BY 1)
  UNION ALL SELECT 'crm_deals', 'pipedrive_id', COUNT(*) FILTER (WHERE n > 1), SUM(n) FROM (SELECT pipedrive_id, COUNT(*) n FROM crm_deals WHERE pipedrive_id IS NOT NULL GROUP BY 1)
  UNION ALL SELECT 'page_views', 'id', COUNT(*) FILTER (WHERE n > 1), SUM(n) FROM (SELECT id, COUNT(*) n FROM page_views WHERE id IS NOT NULL GROUP BY 1)
  UNION ALL SELECT 'audit_versions', 'id', COUNT(*) FILTER (WHERE n > 1), SUM(n) FROM (SELECT id, COUNT(*) n FROM audit_versions WHERE id IS NOT NULL GROUP BY 1)
), o AS (
  SELECT 'page_views' AS table_name, 'chief_id' AS column_name,
    COUNT(*) FILTER (WHERE chief_id NOT IN (SELECT id FROM chief_profiles)) AS bad, COUNT(*) AS total
  FROM page_views WHERE chief_id IS NOT NULL
  UNION ALL
  SELECT 'lead_webhooks', 'deal_id', COUNT(*) FILTER (WHERE deal_id NOT IN (SELECT pipedrive_id FROM crm_deals)), COUNT(*)
  FROM lead_webhooks WHERE deal_id IS NOT NULL
), f AS (
  SELECT 'HARD' AS severity, 'unique' AS "check", table_name, column_name, total, bad FROM u
  UNION ALL SELECT 'AUDIT', 'orphan', table_name, column_name, total, bad FROM o WHERE total > 0
)
SELECT severity, "check", table_name, column_name, CAST(total AS BIGINT) AS total, CAST(bad AS BIGINT) AS bad,
  CAST(CAST((bad * 2000 + greatest(total, 1)) // (2 * greatest(total, 1)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(5,1)) AS pct
FROM f ORDER BY CASE severity WHEN 'HARD' THEN 1 WHEN 'AUDIT' THEN 2 ELSE 3 END, table_name, column_name
