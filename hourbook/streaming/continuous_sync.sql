-- uses: page_winners, stored_keys
WITH winners AS (SELECT * FROM page_winners WHERE mode = 'continuous')
SELECT * EXCLUDE (created_at)
FROM calendar_event LEFT JOIN stored_keys USING (event_id) ANTI JOIN winners USING (event_id)
UNION ALL
SELECT event_id, user_email, user_name, subject, description, start_date, end_date, last_modified,
       false, fetched_at, category_keys
FROM winners
