-- uses: project_entries
SELECT user_email, month,
       (row_number() OVER (
           PARTITION BY user_email, month ORDER BY total_minutes DESC, project_name
       ))::INTEGER AS place,
       project_name, total_minutes,
       total_minutes / sum(total_minutes) OVER (PARTITION BY user_email, month) AS share
FROM (
    SELECT user_email, month, project_name, sum(minutes)::BIGINT AS total_minutes
    FROM project_entries GROUP BY ALL
)
WHERE total_minutes > 0
QUALIFY place <= 3
