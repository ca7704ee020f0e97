-- uses: staged_winners
SELECT w.event_id, arrival_no, versions,
       CASE WHEN e.event_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       CASE WHEN e.event_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN w.user_email IS DISTINCT FROM e.user_email THEN 'user_email' END,
           CASE WHEN w.user_name IS DISTINCT FROM e.user_name THEN 'user_name' END,
           CASE WHEN w.subject IS DISTINCT FROM e.subject THEN 'subject' END,
           CASE WHEN w.description IS DISTINCT FROM e.description THEN 'description' END,
           CASE WHEN w.start_date IS DISTINCT FROM e.start_date THEN 'start_date' END,
           CASE WHEN w.end_date IS DISTINCT FROM e.end_date THEN 'end_date' END,
           CASE WHEN w.is_deleted IS DISTINCT FROM e.is_deleted THEN 'is_deleted' END
       ) END AS changed_fields,
       coalesce(e.created_at, TIMESTAMP '2025-02-01') AS created_at,
       TIMESTAMP '2025-02-01' AS updated_at
FROM staged_winners w LEFT JOIN calendar_event e ON e.event_id = w.event_id
