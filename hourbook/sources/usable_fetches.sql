-- The fetches in which every page is good.
-- uses: page_statuses
SELECT run_id, user_email, min(fetched_at) AS began_at, max(fetched_at) AS ended_at
FROM page_statuses
GROUP BY ALL
HAVING bool_and(good)
