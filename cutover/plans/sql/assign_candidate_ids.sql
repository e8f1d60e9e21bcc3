WITH r AS (SELECT DISTINCT * FROM lead_webhooks WHERE kind = 'mql_candidate' AND cnpj IS NOT NULL AND person_name IS NOT NULL),
f AS (
  SELECT cnpj, person_name, received_at, inbox_id,
         ROW_NUMBER() OVER (PARTITION BY cnpj, person_name ORDER BY received_at, inbox_id) AS rf
  FROM r
)
SELECT cnpj, person_name, ROW_NUMBER() OVER (ORDER BY received_at, inbox_id) AS id FROM f WHERE rf = 1
