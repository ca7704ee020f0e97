-- uses: covered_minutes
WITH shares AS (
    SELECT user_email, projects,
           1 / count(*) OVER (PARTITION BY user_email, moment) / len(projects) AS share
    FROM covered_minutes
    WHERE len(projects) > 0
)
SELECT user_email, project_name, count(*) AS booked_minutes, fsum(share) / 60 AS allocated_hours
FROM (SELECT *, unnest(projects) AS project_name FROM shares)
GROUP BY ALL
