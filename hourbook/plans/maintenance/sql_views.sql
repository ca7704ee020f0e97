-- uses: timed_events, linked_names
SELECT user_email, year(start_date)::INTEGER AS start_year, count(*) AS events,
       count(*) FILTER (len(projects) > 0) AS with_project,
       count(*) FILTER (len(activities) > 0) AS with_activity,
       count(*) FILTER (event_id NOT IN (SELECT event_id FROM linked_names)) AS uncategorised
FROM timed_events
GROUP BY 1, 2
