WITH r AS (SELECT DISTINCT * FROM lead_webhooks WHERE kind = 'lp_lead' AND dedupe_key IS NOT NULL),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dedupe_key ORDER BY received_at, inbox_id) AS rf,
            ROW_NUMBER() OVER (PARTITION BY dedupe_key ORDER BY received_at DESC, inbox_id DESC) AS rl,
            COUNT(*) OVER (PARTITION BY dedupe_key) AS n
  FROM r
)
SELECT f.dedupe_key, f.person_name, f.person_email, f.source, l.payload, CAST(f.n AS INTEGER) AS envios,
  'novo' AS status, f.received_at AS created_at, l.received_at AS updated_at
FROM o f JOIN o l ON f.dedupe_key = l.dedupe_key AND f.rf = 1 AND l.rl = 1
