-- uses: categories_as_string
SELECT (row_number() OVER (ORDER BY created_at DESC, event_id))::INTEGER AS place,
       event_id, subject, user_email, start_date, end_date, created_at, categories
FROM calendar_event JOIN categories_as_string USING (event_id)
QUALIFY place <= 5
