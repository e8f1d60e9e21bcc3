WITH transitions AS (
SELECT id, item_type, item_id, event, created_at, whodunnit,
  NULLIF(trim(regexp_extract(object_changes, '\nstatus:\n-(?: ([^\n]*))?\n-(?: ([^\n]*))?', 1)), '') AS status_de,
  NULLIF(trim(regexp_extract(object_changes, '\nstatus:\n-(?: ([^\n]*))?\n-(?: ([^\n]*))?', 2)), '') AS status_para
FROM audit_versions
WHERE item_type = 'Chief' AND strpos(object_changes, chr(10) || 'status:' || chr(10)) > 0
),
last AS (
  SELECT item_id, created_at, status_para AS status FROM transitions WHERE created_at IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY item_id, created_at ORDER BY id DESC) = 1
),
changes AS (
  SELECT * FROM last WINDOW w AS (PARTITION BY item_id ORDER BY created_at)
  QUALIFY ROW_NUMBER() OVER w = 1 OR status IS DISTINCT FROM LAG(status) OVER w
),
periods AS (
  SELECT item_id AS chief_id, status, created_at AS valid_from, LEAD(created_at) OVER (PARTITION BY item_id ORDER BY created_at) AS valid_to FROM changes
)
SELECT * FROM periods WHERE status IS NOT NULL
