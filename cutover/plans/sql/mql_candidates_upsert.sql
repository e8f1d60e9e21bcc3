WITH r AS (SELECT DISTINCT * FROM lead_webhooks WHERE kind = 'mql_candidate' AND cnpj IS NOT NULL AND person_name IS NOT NULL),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cnpj, person_name ORDER BY received_at, inbox_id) AS rf,
            ROW_NUMBER() OVER (PARTITION BY cnpj, person_name ORDER BY received_at DESC, inbox_id DESC) AS rl,
            COUNT(*) OVER (PARTITION BY cnpj, person_name) AS n
  FROM r
)
SELECT f.cnpj, f.person_name, f.org_name, l.person_email, l.cargo, l.area, f.source, CAST(f.n AS INTEGER) AS version,
  true AS is_active, f.received_at AS created_at, l.received_at AS updated_at
FROM o f JOIN o l ON f.cnpj = l.cnpj AND f.person_name = l.person_name AND f.rf = 1 AND l.rl = 1
