SELECT user_name, calls, round(total_exec_ms, 1) AS total_ms, round(mean_exec_ms, 2) AS mean_ms, rows_returned,
  shared_blks_hit, shared_blks_read, left(regexp_replace(query, '\s+', ' ', 'g'), 300) AS query
FROM statement_stats WHERE database_name = 'principal' ORDER BY total_exec_ms DESC, stat_id LIMIT 20
