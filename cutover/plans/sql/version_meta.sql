SELECT item_id, event, created_at FROM audit_versions WHERE item_type = 'Chief'
