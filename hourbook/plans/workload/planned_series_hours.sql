-- uses: series_occurrences
WITH projects AS (
    SELECT DISTINCT series_id, lower(rtrim(name, ' ')) AS project_key
    FROM (SELECT series_id, unnest(categories) AS name FROM recurring_series)
    WHERE contains(lower(name), '[project]')
)
SELECT project_key, date_trunc('week', clock)::DATE AS week_start, count(*) AS occurrences,
       count(DISTINCT series_id) AS series, count(DISTINCT user_email) AS mailboxes,
       sum(duration_minutes)::BIGINT AS planned_minutes,
       round(planned_minutes / 15) / 4 AS planned_hours
FROM series_occurrences LEFT JOIN projects USING (series_id)
WHERE clock::DATE BETWEEN '2025-01-15' AND '2025-04-15'
GROUP BY 1, 2
