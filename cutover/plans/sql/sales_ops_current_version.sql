WITH r AS (SELECT DISTINCT inbox_id, deal_id, cargo, received_at FROM lead_webhooks WHERE kind = 'sales_op' AND deal_id IS NOT NULL),
o AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY deal_id ORDER BY received_at, inbox_id) AS v,
            COUNT(*) OVER (PARTITION BY deal_id) AS n
  FROM r
)
SELECT deal_id, CAST(v AS INTEGER) AS version, cargo, received_at AS updated_at FROM o WHERE v = n
