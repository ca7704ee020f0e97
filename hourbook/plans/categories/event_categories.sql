-- uses: linked_names
SELECT event_id, category_id, name FROM linked_names
