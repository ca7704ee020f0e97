-- uses: categories_as_string
SELECT * FROM calendar_event JOIN categories_as_string USING (event_id)
WHERE year(start_date) = 2023
