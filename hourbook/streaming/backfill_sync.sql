-- uses: page_winners
SELECT event_id,
       CASE WHEN event_id IN (SELECT event_id FROM calendar_event) THEN 'updated'
            ELSE 'inserted' END AS action,
       user_email, user_name, subject, start_date, end_date, category_keys
FROM page_winners
WHERE mode = 'backfill'
