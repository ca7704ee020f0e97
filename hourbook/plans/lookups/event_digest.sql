-- uses: categories_as_string
SELECT event_id, subject,
       array_to_string([
           strftime(timezone('Europe/Amsterdam', timezone('UTC', moment)), '%Y-%m-%d %H:%M')
           FOR moment IN [start_date, end_date]], ' to ') AS local_time,
       array_to_string([
           strftime(moment, '%Y-%m-%d %H:%M')
           FOR moment IN [start_date, end_date]], ' to ') AS utc_time,
       coalesce(user_name, 'None') || ' (' || user_email || ')' AS user_label,
       coalesce(categories, 'None') AS categories,
       left(nullif(description, ''), 100) || '...' AS description_start
FROM calendar_event JOIN categories_as_string USING (event_id)
WHERE start_date >= '2023-01-01' AND end_date <= '2023-12-31'
