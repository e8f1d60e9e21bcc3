WITH v AS (
  SELECT chief_id, CAST(created_at AS DATE) AS d, created_at FROM page_views WHERE created_at < TIMESTAMP '2026-01-01'
), seen AS (
  SELECT chief_id, COUNT(*) FILTER (d >= DATE '2025-12-01') AS views,
    COUNT(DISTINCT d) FILTER (d >= DATE '2025-12-01') AS visit_days, MAX(created_at) AS last_view_at
  FROM v GROUP BY 1
), log AS (
  SELECT *, regexp_extract(object_changes, '\nstatus:\n-(?: ([^\n]*))?\n-(?: ([^\n]*))?', 2) AS status_to
  FROM audit_versions WHERE item_type = 'Chief' AND created_at < TIMESTAMP '2026-01-01'
), saved AS (
  SELECT item_id, MAX(created_at) AS last_saved_at FROM log WHERE event = 'update' GROUP BY 1
), changed AS (
  SELECT item_id, NULLIF(trim(status_to), '') AS last_status, created_at AS last_status_at FROM log
  WHERE strpos(object_changes, chr(10) || 'status:' || chr(10)) > 0
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT id AS chief_id, COALESCE(views, 0) AS views, COALESCE(visit_days, 0) AS visit_days,
  COALESCE(visit_days, 0) >= 3 AS is_engaged, last_view_at, last_saved_at, last_status, last_status_at
FROM chief_profiles p
LEFT JOIN seen ON seen.chief_id = p.id LEFT JOIN saved ON saved.item_id = p.id LEFT JOIN changed ON changed.item_id = p.id
