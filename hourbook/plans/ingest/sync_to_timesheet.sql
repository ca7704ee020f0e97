-- uses: sync_calendars, page_winners, linked_names
WITH winners AS (SELECT * FROM page_winners WHERE mode = 'sync'),
keys AS (
    SELECT event_id, category_key FROM linked_names ANTI JOIN winners USING (event_id)
    UNION SELECT event_id, lower(rtrim(unnest(categories), ' ')) FROM winners
)
SELECT user_email, user_name,
       timezone('Europe/Amsterdam', timezone('UTC', start_date))::DATE AS event_date,
       p.category_key AS project_key, a.category_key AS activity_key,
       sum(date_diff('minute', start_date, end_date))::BIGINT AS total_minutes,
       round(total_minutes / 15)::BIGINT / 4 AS total_hours
FROM sync_calendars e
JOIN keys p ON p.event_id = e.event_id AND contains(p.category_key, '[project]')
LEFT JOIN keys a ON a.event_id = e.event_id AND contains(a.category_key, '[activity]')
WHERE NOT is_deleted
GROUP BY 1, 2, 3, 4, 5
