-- uses: read_users
WITH remaining AS (
    SELECT event_id FROM calendar_event SEMI JOIN read_users ON user_email = mail
    WHERE NOT starts_with(event_id, 'trial_')
)
SELECT 'link' AS kind, event_id, category_id
FROM calendar_event_calendar_category JOIN remaining USING (event_id)
UNION ALL SELECT 'event', event_id, NULL FROM remaining
UNION ALL SELECT 'category', NULL, category_id FROM calendar_category
