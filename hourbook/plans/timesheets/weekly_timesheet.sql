-- uses: project_entries
WITH days AS (
    SELECT user_email, project_name, event_date, sum(minutes) AS day_minutes,
           round(day_minutes / 15)::BIGINT / 4 AS hours
    FROM project_entries
    GROUP BY 1, 2, 3
)
SELECT user_email, date_trunc('week', event_date)::DATE AS week_start, project_name,
       coalesce(sum(hours) FILTER (isodow(event_date) = 1), 0) AS mon_hours,
       coalesce(sum(hours) FILTER (isodow(event_date) = 2), 0) AS tue_hours,
       coalesce(sum(hours) FILTER (isodow(event_date) = 3), 0) AS wed_hours,
       coalesce(sum(hours) FILTER (isodow(event_date) = 4), 0) AS thu_hours,
       coalesce(sum(hours) FILTER (isodow(event_date) = 5), 0) AS fri_hours,
       coalesce(sum(hours) FILTER (isodow(event_date) = 6), 0) AS sat_hours,
       coalesce(sum(hours) FILTER (isodow(event_date) = 7), 0) AS sun_hours,
       sum(hours) AS week_hours, sum(day_minutes)::BIGINT AS week_minutes
FROM days
GROUP BY ALL
