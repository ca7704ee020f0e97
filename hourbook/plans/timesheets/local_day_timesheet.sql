-- uses: covered_minutes, mailbox_zones
SELECT user_email, timezone(zone_name, timezone('UTC', moment))::DATE AS local_date, project_name,
       count(DISTINCT event_id) AS events, count(*) AS total_minutes,
       round(total_minutes / 15) / 4 AS total_hours
FROM (SELECT *, unnest(projects) AS project_name FROM covered_minutes)
JOIN mailbox_zones USING (user_email)
GROUP BY 1, 2, 3
