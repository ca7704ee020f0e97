-- uses: project_entries, linked_names
SELECT CASE WHEN grouping(project_name) = 1 THEN 'total' WHEN grouping(month) = 1 THEN 'project'
            WHEN grouping(a.name) = 1 THEN 'month' ELSE 'activity' END AS level,
       project_name, month, a.name AS activity_name, sum(minutes)::BIGINT AS total_minutes,
       round(total_minutes / 15)::BIGINT / 4 AS total_hours,
       count(DISTINCT e.event_id) AS events, count(DISTINCT user_email) AS mailboxes
FROM project_entries e LEFT JOIN linked_names a ON a.event_id = e.event_id AND a.is_activity
GROUP BY ROLLUP (project_name, month, a.name)
HAVING count(*) > 0
