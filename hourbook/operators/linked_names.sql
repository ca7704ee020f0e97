-- Each link with its category's name, key and flags.
SELECT event_id, category_id, name, l.created_at AS linked_at,
       lower(rtrim(name, ' ')) AS category_key,
       contains(lower(name), '[project]') AS is_project,
       contains(lower(name), '[activity]') AS is_activity
FROM calendar_event_calendar_category l JOIN calendar_category USING (category_id)
