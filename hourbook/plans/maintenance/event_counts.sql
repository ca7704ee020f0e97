-- uses: apply_batch
SELECT user_email,
       count(*) FILTER (side = 'before') AS events_before,
       count(*) FILTER (side = 'after') AS events_after,
       count(*) FILTER (side = 'after' AND NOT is_deleted) AS active_after,
       count(*) FILTER (event_id NOT IN (SELECT event_id FROM calendar_event)) AS inserted,
       events_after - events_before AS net_change
FROM (
    SELECT 'before' AS side, event_id, user_email, is_deleted FROM calendar_event
    UNION ALL SELECT 'after', event_id, user_email, is_deleted FROM apply_batch
)
GROUP BY ROLLUP (user_email)
