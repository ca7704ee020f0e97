-- uses: user_sync_windows
SELECT event_id, user_email, start_date, end_date, is_deleted, window_start, window_end,
       start_date >= window_start AND end_date <= window_end AS wholly_inside
FROM calendar_event JOIN user_sync_windows USING (user_email)
WHERE centre_date = '2025-01-15' AND start_date < window_end AND end_date > window_start
