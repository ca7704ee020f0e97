-- uses: categories_as_json
SELECT event_id, user_email, user_name, subject,
       timezone('Europe/Amsterdam', timezone('UTC', start_date)) AS local_start,
       timezone('Europe/Amsterdam', timezone('UTC', end_date)) AS local_end,
       description, last_modified, is_deleted, created_at, updated_at, categories
FROM calendar_event JOIN categories_as_json USING (event_id)
WHERE NOT is_deleted AND start_date::DATE = '2025-01-15'
