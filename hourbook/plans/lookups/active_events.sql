SELECT * EXCLUDE (created_at, updated_at) FROM calendar_event WHERE NOT is_deleted
