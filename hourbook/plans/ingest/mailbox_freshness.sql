-- uses: mailbox_zones, listed_mailboxes, usable_fetches
WITH figures AS (
    SELECT user_email, last_good_run, last_good_at,
           (SELECT count(*) FROM (SELECT DISTINCT run_id FROM event_pages)
            WHERE last_good_run IS NULL OR run_id > last_good_run) AS runs_behind,
           (SELECT count(*) FROM calendar_event e
            WHERE e.user_email = m.user_email AND NOT is_deleted) AS active_events
    FROM mailbox_zones m
    LEFT JOIN (
        SELECT user_email, max(run_id) AS last_good_run, arg_max(ended_at, run_id) AS last_good_at
        FROM usable_fetches GROUP BY user_email
    ) USING (user_email)
)
SELECT user_email,
       CASE WHEN user_email NOT IN (SELECT user_email FROM listed_mailboxes) THEN 'unlisted'
            WHEN last_good_run IS NULL THEN 'never_synced'
            WHEN runs_behind > 0 THEN 'stale' ELSE 'fresh' END AS status,
       last_good_run, last_good_at, runs_behind, active_events
FROM figures
