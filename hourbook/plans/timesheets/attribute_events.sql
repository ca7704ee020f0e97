-- uses: timed_events, linked_names
SELECT e.event_id, p.name AS project_name, a.name AS activity_name, user_email, start_date, minutes
FROM timed_events e
LEFT JOIN linked_names p ON p.event_id = e.event_id AND p.is_project
LEFT JOIN linked_names a ON a.event_id = e.event_id AND a.is_activity
