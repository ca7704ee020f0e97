-- uses: staged_winners, wanted_links, categories_as_string
SELECT * FROM calendar_event
JOIN categories_as_string USING (event_id) ANTI JOIN staged_winners USING (event_id)
UNION ALL
SELECT event_id, w.user_email, w.user_name, w.subject, w.description, w.start_date, w.end_date,
       w.last_modified, w.is_deleted, coalesce(created_at, TIMESTAMP '2025-02-01'),
       TIMESTAMP '2025-02-01',
       (SELECT string_agg(name, ', ' ORDER BY name)
        FROM wanted_links l WHERE l.event_id = w.event_id)
FROM staged_winners w LEFT JOIN calendar_event USING (event_id)
