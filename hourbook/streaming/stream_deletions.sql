-- uses: staged_winners
SELECT event_id, count(DISTINCT noticed_at) AS notices, max(noticed_at) AS last_noticed_at,
       staged_at,
       CASE WHEN staged_at > max(noticed_at) THEN w.is_deleted ELSE true END AS is_deleted
FROM deletion_notices LEFT JOIN staged_winners w USING (event_id)
WHERE staged_at IS NOT NULL OR event_id IN (SELECT event_id FROM calendar_event)
GROUP BY event_id, staged_at, w.is_deleted
