-- uses: linked_names
WITH tags AS (
    SELECT event_id, category_id, name, count(*) OVER (PARTITION BY category_id) AS events
    FROM linked_names JOIN calendar_event USING (event_id)
    WHERE NOT is_deleted
)
SELECT a.name AS if_name, b.name AS then_name, count(*) AS together,
       count(*) / a.events AS confidence,
       count(*) / a.events / (b.events / (SELECT count(DISTINCT event_id) FROM tags)) AS lift
FROM tags a JOIN tags b ON a.event_id = b.event_id AND a.category_id <> b.category_id
GROUP BY a.category_id, a.name, a.events, b.category_id, b.name, b.events
HAVING count(*) >= 5 AND 2 * count(*) >= a.events
