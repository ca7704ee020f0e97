-- uses: linked_names
SELECT * EXCLUDE (created_at, updated_at)
FROM calendar_event
WHERE event_id IN (SELECT event_id FROM linked_names WHERE category_key = 'billable')
