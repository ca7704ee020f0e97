SELECT * EXCLUDE (created_at, updated_at, by_id, by_prefix),
       CASE WHEN by_id AND by_prefix THEN 'both' WHEN by_id THEN 'id'
            ELSE 'prefix' END AS matched_by
FROM (
    SELECT *, starts_with(event_id, 'trial_') AS by_prefix,
           EXISTS (SELECT 1 FROM deletion_notices n WHERE n.event_id = e.event_id) AS by_id
    FROM calendar_event e
)
WHERE by_id OR by_prefix
