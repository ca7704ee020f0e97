-- uses: project_entries, linked_names
SELECT user_email, user_name, event_date, project_name, a.name AS activity_name,
       sum(minutes)::BIGINT AS total_minutes, round(total_minutes / 15)::BIGINT / 4 AS total_hours
FROM project_entries e LEFT JOIN linked_names a ON a.event_id = e.event_id AND a.is_activity
GROUP BY 1, 2, 3, 4, 5
