-- uses: project_entries
WITH logged AS (
    SELECT *, lead(event_date) OVER (PARTITION BY user_email ORDER BY event_date) AS next_date
    FROM (SELECT DISTINCT user_email, event_date FROM project_entries WHERE isodow(event_date) <= 5)
)
SELECT user_email, min(day) AS first_missing, max(day) AS last_missing, count(*) AS working_days
FROM (SELECT *, event_date + unnest(range(1, next_date - event_date))::INTEGER AS day FROM logged)
WHERE isodow(day) <= 5
GROUP BY user_email, event_date
