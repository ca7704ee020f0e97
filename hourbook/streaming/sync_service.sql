-- uses: fetch_outcomes, listed_mailboxes, page_winners
SELECT run_id, user_email,
       CASE WHEN NOT usable THEN 'failed'
            WHEN user_email NOT IN (FROM listed_mailboxes) THEN 'unlisted'
            ELSE 'merged' END AS outcome,
       0::BIGINT AS damaged_pages,
       (SELECT count(*) FROM page_winners w
        WHERE mode = 'continuous' AND w.run_id = f.run_id AND w.user_email = f.user_email
       ) AS current_events,
       0::BIGINT AS deleted_events
FROM fetch_outcomes f
