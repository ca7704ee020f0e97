-- uses: listed_mailboxes, fetch_outcomes, normalize_events
SELECT run_id, user_email,
       CASE WHEN usable IS NULL THEN 'not_fetched' WHEN NOT usable THEN 'failed'
            WHEN entries = 0 THEN 'empty' ELSE 'synced' END AS status,
       count(position) AS fetched, count(position) - count(reject_reason) AS accepted,
       count(reject_reason) AS rejected,
       count(DISTINCT event_id) FILTER (reject_reason IS NULL) AS distinct_events
FROM (SELECT * FROM (SELECT DISTINCT run_id FROM event_pages), listed_mailboxes)
LEFT JOIN fetch_outcomes USING (run_id, user_email)
LEFT JOIN normalize_events USING (run_id, user_email)
GROUP BY ALL
