-- uses: timed_events, linked_names
WITH delays AS (
    SELECT user_email, month, minutes,
           date_diff('microsecond', end_date, min(linked_at)) / 3600000000 AS hours
    FROM timed_events JOIN linked_names USING (event_id)
    WHERE is_project
    GROUP BY event_id, user_email, month, minutes, end_date
)
SELECT user_email, month, count(*) AS events, count(*) FILTER (hours > 24) AS late_events,
       coalesce(sum(minutes) FILTER (hours > 24), 0)::BIGINT AS late_minutes,
       median(hours) FILTER (hours > 24) AS median_late_hours
FROM delays
GROUP BY ALL
