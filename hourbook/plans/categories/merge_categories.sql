-- uses: winner_mentions
SELECT *, contains(lower(name), '[project]')::INTEGER AS is_project,
       contains(lower(name), '[activity]')::INTEGER AS is_activity
FROM (
    SELECT * FROM calendar_category
    UNION ALL
    SELECT (SELECT greatest(max(category_id), 0) FROM calendar_category)
               + row_number() OVER (ORDER BY category_key),
           first(name ORDER BY arrival_no, place), TIMESTAMP '2025-02-01', TIMESTAMP '2025-02-01'
    FROM winner_mentions
    WHERE category_key NOT IN (SELECT lower(rtrim(c.name, ' ')) FROM calendar_category c)
    GROUP BY category_key
)
