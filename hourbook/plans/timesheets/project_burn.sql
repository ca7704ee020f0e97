-- uses: project_entries
SELECT d.project_name, d.event_date,
       (sum(minutes) FILTER (e.event_date = d.event_date))::BIGINT AS day_minutes,
       sum(minutes)::BIGINT AS cumulative_minutes,
       (sum(minutes) FILTER (e.event_date >= d.event_date - 27))::BIGINT AS last_28_days_minutes,
       count(DISTINCT user_email) AS contributors_so_far
FROM (SELECT DISTINCT project_name, event_date FROM project_entries) d
JOIN project_entries e ON e.project_name = d.project_name AND e.event_date <= d.event_date
GROUP BY ALL
