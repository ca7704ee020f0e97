-- uses: page_winners, stored_keys
WITH winners AS (SELECT * FROM page_winners WHERE mode = 'sync')
SELECT * FROM calendar_event
LEFT JOIN stored_keys USING (event_id) ANTI JOIN winners USING (event_id)
UNION ALL
SELECT event_id, w.user_email, w.user_name, w.subject, w.description, w.start_date, w.end_date,
       w.last_modified, false, coalesce(created_at, first_fetched_at), fetched_at, category_keys
FROM winners w LEFT JOIN calendar_event USING (event_id)
