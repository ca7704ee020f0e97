-- uses: timed_events
WITH days AS (
    SELECT user_email, event_date, sum(minutes)::BIGINT AS day_minutes
    FROM timed_events WHERE len(projects) > 0 GROUP BY ALL
), norms AS (
    SELECT user_email, median(day_minutes::DOUBLE) AS median_minutes
    FROM days GROUP BY ALL HAVING count(*) >= 5
), spreads AS (
    SELECT user_email, median(abs(day_minutes - median_minutes)) AS spread_minutes
    FROM days JOIN norms USING (user_email) GROUP BY ALL
)
SELECT *, CASE WHEN day_minutes > median_minutes THEN 'high' ELSE 'low' END AS direction
FROM days JOIN norms USING (user_email) JOIN spreads USING (user_email)
WHERE abs(day_minutes - median_minutes) > greatest(4 * spread_minutes, 60)
