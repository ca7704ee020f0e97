-- uses: linked_names
SELECT event_id, string_agg(name, ', ' ORDER BY name) AS categories
FROM calendar_event LEFT JOIN linked_names USING (event_id)
GROUP BY event_id
