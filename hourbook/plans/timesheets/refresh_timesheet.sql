-- uses: day_overview, apply_batch, linked_names, staged_winners, wanted_links
WITH names AS (
    SELECT event_id, name FROM linked_names ANTI JOIN staged_winners USING (event_id)
    UNION ALL SELECT event_id, name FROM wanted_links
), new_entries AS (
    SELECT user_email, user_name,
           timezone('Europe/Amsterdam', timezone('UTC', start_date))::DATE AS event_date,
           p.name AS project_name, a.name AS activity_name,
           date_diff('minute', start_date, end_date) AS minutes
    FROM apply_batch e
    JOIN names p ON p.event_id = e.event_id AND contains(lower(p.name), '[project]')
    LEFT JOIN names a ON a.event_id = e.event_id AND contains(lower(a.name), '[activity]')
    WHERE NOT is_deleted
), compared AS (
    SELECT user_email, user_name, event_date, project_name, activity_name,
           sum(total_minutes)::BIGINT AS old_minutes, sum(minutes)::BIGINT AS new_minutes
    FROM (SELECT * FROM day_overview UNION ALL BY NAME SELECT * FROM new_entries)
    GROUP BY ALL
)
SELECT user_email, user_name, event_date, project_name, activity_name,
       CASE WHEN old_minutes IS NULL THEN 'added' WHEN new_minutes IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_minutes, new_minutes,
       (round(coalesce(new_minutes, 0) / 15) - round(coalesce(old_minutes, 0) / 15))::BIGINT / 4
           AS hours_delta
FROM compared
WHERE old_minutes IS DISTINCT FROM new_minutes
