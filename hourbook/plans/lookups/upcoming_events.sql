-- uses: default_calendars
SELECT user_email,
       row_number() OVER (PARTITION BY user_email ORDER BY start_date, event_id)::INTEGER AS place,
       event_id, coalesce(subject, 'No Subject') AS subject, start_date, end_date
FROM calendar_event JOIN default_calendars USING (user_email)
WHERE default_count > 0 AND NOT is_deleted AND start_date < '2025-01-22' AND end_date > '2025-01-15'
QUALIFY place <= 5
