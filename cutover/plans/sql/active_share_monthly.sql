WITH anchors AS (
  SELECT CAST(a AS DATE) AS anchor
  FROM generate_series(TIMESTAMP '2025-12-31' - INTERVAL 240 DAY, TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(a)
), days AS (
  SELECT DISTINCT startup_id, CAST(created_at AS DATE) AS d FROM page_views WHERE startup_id IS NOT NULL
), act AS (
  SELECT a.anchor, d.startup_id FROM anchors a JOIN days d ON d.d BETWEEN a.anchor - 30 AND a.anchor
  GROUP BY 1, 2 HAVING COUNT(*) >= 3
), months AS (
  SELECT date_trunc('month', a.anchor) AS m, COUNT(act.startup_id) AS active, COUNT(DISTINCT a.anchor) AS days
  FROM anchors a LEFT JOIN act ON act.anchor = a.anchor GROUP BY 1
), totals AS (
  SELECT *, (SELECT COUNT(*) FROM companies WHERE status = 'active' AND date_trunc('month', created_at) <= m) AS total FROM months
)
SELECT CAST(year(m) AS VARCHAR) || '-' || CAST(month(m) AS VARCHAR) AS month,
  CAST((active * 20000000 + days) // (2 * days) AS DECIMAL(38,0)) * 0.0000001 AS avg_active_users,
  total AS total_startups,
  CASE WHEN total > 0 THEN CAST((active * 20000000 + days * total) // (2 * days * total) AS DECIMAL(38,0)) * 0.0000001 END AS percent_active
FROM totals
