-- uses: project_entries
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY user_email) AS size
    FROM (SELECT DISTINCT user_email, project_name FROM project_entries)
    QUALIFY size >= 3
)
SELECT a.user_email AS email_a, b.user_email AS email_b, count(*) AS shared_projects,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.project_name = b.project_name AND a.user_email < b.user_email
GROUP BY a.user_email, a.size, b.user_email, b.size
HAVING similarity >= 0.6
