-- The local start of every occurrence up to 2030-01-15, counted off from each series' first.
WITH numbered AS (
    SELECT *, unnest(range((DATE '2030-01-15' - local_start::DATE) // repeat_every + 1)) AS n
    FROM recurring_series
    WHERE frequency IN ('daily', 'weekly', 'monthly') AND repeat_every >= 1
      AND duration_minutes >= 0 AND zone_name IN (SELECT name FROM pg_timezone_names())
)
SELECT *, local_start + CASE frequency
              WHEN 'daily' THEN to_days((n * repeat_every)::INTEGER)
              WHEN 'weekly' THEN to_weeks((n * repeat_every)::INTEGER)
              ELSE to_months((n * repeat_every)::INTEGER) END AS clock
FROM numbered
WHERE clock::DATE <= least(until_date, DATE '2030-01-15')
