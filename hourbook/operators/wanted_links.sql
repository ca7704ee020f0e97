-- The categories that the staged winners' lists resolve to.
-- uses: winner_mentions, merge_categories
SELECT event_id, min(c.category_id) AS category_id, arg_min(c.name, c.category_id) AS name
FROM winner_mentions m JOIN merge_categories c ON lower(rtrim(c.name, ' ')) = m.category_key
GROUP BY event_id, category_key
