SELECT user_name, application_name, COUNT(*) AS total, COUNT(*) FILTER (state = 'active') AS active,
  COUNT(*) FILTER (state LIKE 'idle in transaction%') AS idle_in_transaction
FROM client_sessions WHERE database_name = 'principal' AND backend_type = 'client backend'
GROUP BY 1, 2
