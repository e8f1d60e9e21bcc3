WITH t AS (
  SELECT NULLIF(trim(regexp_extract(object_changes, '\nstatus:\n-(?: ([^\n]*))?\n-(?: ([^\n]*))?', 1)), '') AS status_de,
         NULLIF(trim(regexp_extract(object_changes, '\nstatus:\n-(?: ([^\n]*))?\n-(?: ([^\n]*))?', 2)), '') AS status_para
  FROM audit_versions
  WHERE item_type = 'Chief' AND strpos(object_changes, chr(10) || 'status:' || chr(10)) > 0
)
SELECT status_de, status_para, COUNT(*) AS n FROM t GROUP BY 1, 2
ORDER BY n DESC, status_de ASC NULLS LAST, status_para ASC NULLS LAST LIMIT 12
