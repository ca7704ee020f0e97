-- Every name in the lists of the staged winners.
-- uses: staged_winners
SELECT *, lower(rtrim(name, ' ')) AS category_key
FROM (
    SELECT event_id, arrival_no, unnest(categories) AS name,
           generate_subscripts(categories, 1) AS place
    FROM staged_winners
)
