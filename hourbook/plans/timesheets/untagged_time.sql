-- uses: timed_events
SELECT user_email, month, count(*) AS events, sum(minutes)::BIGINT AS total_minutes,
       coalesce(sum(minutes) FILTER (p = 0), 0)::BIGINT AS no_project_minutes,
       coalesce(sum(minutes) FILTER (p > 0 AND a = 0), 0)::BIGINT AS no_activity_minutes,
       coalesce(sum(minutes * (p * greatest(a, 1) - 1)) FILTER (p > 0), 0)::BIGINT AS extra_minutes,
       count(*) FILTER (p > 0) / count(*) AS coverage
FROM (SELECT *, len(projects) AS p, len(activities) AS a FROM timed_events)
GROUP BY ALL
