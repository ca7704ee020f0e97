-- uses: winner_mentions
SELECT event_id, category_key, arg_min(name, place) AS name, count(*) AS mentions
FROM winner_mentions
GROUP BY event_id, category_key
