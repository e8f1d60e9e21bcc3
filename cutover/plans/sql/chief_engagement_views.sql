SELECT chief_id, COUNT(*) AS views, COUNT(path) AS views_with_path,
  COUNT(DISTINCT CAST(created_at AS DATE)) AS active_days,
  MIN(event_at) AS first_event_at, MAX(event_at) AS last_event_at,
  MIN(created_at) AS first_seen_at, MAX(created_at) AS last_seen_at
FROM page_views WHERE chief_id IS NOT NULL GROUP BY 1
