SELECT event, COUNT(*) AS n FROM audit_versions WHERE item_type = 'Chief' GROUP BY 1
