SELECT user_email, n // 20 AS page_no, (n % 20)::INTEGER AS position, event_id, subject, start_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_email ORDER BY start_date, event_id) - 1 AS n
    FROM calendar_event
    WHERE NOT is_deleted
)
