-- uses: linked_names
SELECT category_id, name, count(*) AS events, count(*) FILTER (NOT is_deleted) AS active_events,
       count(DISTINCT user_email) AS mailboxes,
       min(start_date) AS first_start, max(start_date) AS last_start
FROM linked_names JOIN calendar_event USING (event_id)
GROUP BY ALL
