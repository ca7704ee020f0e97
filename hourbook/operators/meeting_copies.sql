-- The events that can be copies of a meeting, each with the lowest id among its fellow copies.
-- uses: timed_events
SELECT *, min(event_id) OVER (PARTITION BY user_name, subject, start_date, end_date) AS meeting_id
FROM timed_events
WHERE user_name <> '' AND subject <> '' AND end_date > start_date
