-- uses: day_overview
SELECT project_name, strftime(event_date, '%Y-%m') AS month, count(*) AS lines,
       sum(total_minutes)::BIGINT AS exact_minutes, sum(total_hours * 60)::BIGINT AS billed_minutes,
       billed_minutes - exact_minutes AS drift_minutes,
       count(*) FILTER (total_minutes > 0 AND total_hours = 0) AS lost_lines
FROM day_overview
GROUP BY 1, 2
