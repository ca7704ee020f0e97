-- Active events with their minutes, their report day and the lists of their tags.
-- uses: linked_names
SELECT e.*, date_diff('minute', start_date, end_date) AS minutes,
       timezone('Europe/Amsterdam', timezone('UTC', start_date))::DATE AS event_date,
       strftime(event_date, '%Y-%m') AS month,
       coalesce(t.projects, []) AS projects, coalesce(t.activities, []) AS activities
FROM calendar_event e
LEFT JOIN (
    SELECT event_id, list(name) FILTER (is_project) AS projects,
           list(name) FILTER (is_activity) AS activities
    FROM linked_names GROUP BY event_id
) t USING (event_id)
WHERE NOT is_deleted
