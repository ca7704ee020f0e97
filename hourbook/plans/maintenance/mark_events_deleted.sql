SELECT event_id, user_email, is_deleted OR newly AS is_deleted,
       CASE WHEN newly THEN TIMESTAMP '2025-02-01' ELSE updated_at END AS updated_at,
       newly AS newly_deleted
FROM (
    SELECT *, NOT is_deleted
              AND EXISTS (SELECT 1 FROM deletion_notices n WHERE n.event_id = e.event_id) AS newly
    FROM calendar_event e
)
