-- uses: linked_names
SELECT event_id,
       to_json(list({'name': name} ORDER BY name) FILTER (name IS NOT NULL))::VARCHAR AS categories
FROM calendar_event LEFT JOIN linked_names USING (event_id)
GROUP BY event_id
