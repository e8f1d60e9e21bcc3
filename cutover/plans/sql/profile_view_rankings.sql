SELECT chief_id, COUNT(*) AS view_count, RANK() OVER (ORDER BY COUNT(*) DESC) AS rank, 'demand' AS ranking_type
FROM page_views WHERE chief_id IN (SELECT id FROM chief_profiles) GROUP BY chief_id
