SELECT chief_id, startup_id, path, event_at, created_at FROM page_views
