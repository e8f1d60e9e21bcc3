SELECT id, item_type, item_id, event, created_at, whodunnit,
  NULLIF(trim(regexp_extract(object_changes, '\nstatus:\n-(?: ([^\n]*))?\n-(?: ([^\n]*))?', 1)), '') AS status_de,
  NULLIF(trim(regexp_extract(object_changes, '\nstatus:\n-(?: ([^\n]*))?\n-(?: ([^\n]*))?', 2)), '') AS status_para
FROM audit_versions
WHERE item_type = 'Chief' AND strpos(object_changes, chr(10) || 'status:' || chr(10)) > 0
