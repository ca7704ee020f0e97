WITH requested AS (
    SELECT lower(rtrim(spelling, ' ')) AS category_key,
           first(spelling ORDER BY arrival_no, place) AS first_spelling
    FROM (
        SELECT arrival_no, unnest(categories) AS spelling,
               generate_subscripts(categories, 1) AS place
        FROM staged_events
    )
    WHERE length(spelling) <= 255
    GROUP BY category_key
), known AS (
    SELECT lower(rtrim(name, ' ')) AS category_key, min(category_id) AS stored_id,
           arg_min(name, category_id) AS stored_name
    FROM calendar_category
    GROUP BY category_key
)
SELECT category_key, coalesce(stored_name, first_spelling) AS name,
       coalesce(stored_id, (SELECT greatest(max(category_id), 0) FROM calendar_category)
           + row_number() OVER (PARTITION BY stored_id ORDER BY category_key)) AS category_id,
       stored_id, stored_id IS NULL AS is_new
FROM requested LEFT JOIN known USING (category_key)
