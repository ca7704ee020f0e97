-- uses: staged_winners, stored_keys, distinct_event_categories
SELECT * FROM calendar_event
LEFT JOIN stored_keys USING (event_id) ANTI JOIN staged_winners USING (event_id)
UNION ALL
SELECT event_id, w.user_email, w.user_name, w.subject, w.description, w.start_date, w.end_date,
       w.last_modified, w.is_deleted, coalesce(created_at, first_staged_at), staged_at,
       (SELECT string_agg(category_key, ', ' ORDER BY category_key)
        FROM distinct_event_categories c WHERE c.event_id = w.event_id)
FROM staged_winners w LEFT JOIN calendar_event USING (event_id)
