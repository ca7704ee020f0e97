-- uses: linked_names
SELECT strftime(start_date, '%Y-%m') AS start_month, count(*) AS events,
       count(*) FILTER (is_deleted) AS deleted_events,
       len(flatten(list(ids))) AS links, len(list_distinct(flatten(list(ids)))) AS categories,
       count(*) - count(subject) AS null_subjects,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars,
       min(start_date) AS first_start, max(created_at) AS last_created
FROM calendar_event
LEFT JOIN (SELECT event_id, list(category_id) AS ids FROM linked_names GROUP BY 1) USING (event_id)
GROUP BY start_month
