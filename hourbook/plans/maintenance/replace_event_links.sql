-- uses: wanted_links, linked_names, staged_winners
SELECT event_id, coalesce(w.name, l.name) AS name,
       CASE WHEN l.name IS NULL THEN 'added' WHEN w.name IS NULL THEN 'removed'
            ELSE 'kept' END AS action,
       coalesce(linked_at, TIMESTAMP '2025-02-01') AS created_at
FROM wanted_links w
FULL JOIN (SELECT * FROM linked_names SEMI JOIN staged_winners USING (event_id)) l
    USING (event_id, category_id)
