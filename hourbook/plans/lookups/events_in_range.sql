-- uses: categories_as_string
SELECT * EXCLUDE (created_at, updated_at)
         REPLACE (coalesce(categories, 'No categories') AS categories)
FROM calendar_event JOIN categories_as_string USING (event_id)
WHERE start_date >= '2023-01-01' AND end_date <= '2023-01-31'
