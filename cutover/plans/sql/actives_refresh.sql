WITH anchors AS (
  SELECT CAST(a AS DATE) AS anchor
  FROM generate_series(TIMESTAMP '2025-12-31' - INTERVAL 240 DAY, TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(a)
), days AS (
  SELECT DISTINCT chief_id, CAST(created_at AS DATE) AS d FROM page_views WHERE chief_id IS NOT NULL
), act AS (
  SELECT a.anchor, d.chief_id FROM anchors a JOIN days d ON d.d BETWEEN a.anchor - 30 AND a.anchor
  GROUP BY 1, 2 HAVING COUNT(*) >= 3
), per AS (
  SELECT a.anchor, COUNT(act.chief_id) AS n FROM anchors a LEFT JOIN act ON act.anchor = a.anchor GROUP BY 1
)
SELECT CAST(year(anchor) AS VARCHAR) || '-' || CAST(month(anchor) AS VARCHAR) AS month,
  CAST(CAST((SUM(n) * 200 + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS avg_active_users
FROM per GROUP BY 1
