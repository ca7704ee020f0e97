-- Each stored event's distinct category keys as one string.
-- uses: linked_names
SELECT event_id, string_agg(category_key, ', ' ORDER BY category_key) AS category_keys
FROM (SELECT DISTINCT event_id, category_key FROM linked_names)
GROUP BY event_id
