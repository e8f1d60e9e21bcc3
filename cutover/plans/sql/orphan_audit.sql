WITH c AS (
  SELECT 'page_views' AS table_name, 'chief_id' AS column_name, CAST(chief_id AS VARCHAR) AS v,
         'chief' AS rule FROM page_views WHERE chief_id IS NOT NULL
  UNION ALL
  SELECT 'lead_webhooks', 'deal_id', CAST(deal_id AS VARCHAR), 'deal' FROM lead_webhooks WHERE deal_id IS NOT NULL
), k AS (
  SELECT *, CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS key FROM c
), x AS (
  SELECT table_name, column_name,
    CASE WHEN rule = 'chief' THEN key IN (SELECT id FROM chief_profiles)
         ELSE key IN (SELECT pipedrive_id FROM crm_deals) END AS hit
  FROM k
)
SELECT table_name, column_name, COUNT(*) AS total, COUNT(*) FILTER (WHERE hit IS NOT TRUE) AS orphans,
  CAST(CAST((COUNT(*) FILTER (WHERE hit IS NOT TRUE) * 2000 + greatest(COUNT(*), 1)) // (2 * greatest(COUNT(*), 1)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(5,1)) AS pct
FROM x GROUP BY 1, 2
