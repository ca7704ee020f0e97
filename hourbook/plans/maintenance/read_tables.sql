SELECT 'calendar_event' AS table_name, count(*) AS row_count,
       min(created_at) AS first_created, max(updated_at) AS last_updated
FROM calendar_event
UNION ALL SELECT 'calendar_category', count(*), min(created_at), max(updated_at)
FROM calendar_category
UNION ALL SELECT 'calendar_event_calendar_category', count(*), min(created_at), max(updated_at)
FROM calendar_event_calendar_category
