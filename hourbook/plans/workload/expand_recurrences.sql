-- uses: series_occurrences
SELECT series_id, n AS occurrence_no, user_email, subject,
       CASE WHEN timezone(zone_name, timezone('UTC', early)) = clock THEN early
            ELSE timezone('UTC', timezone(zone_name, clock)) END AS start_date,
       start_date + to_minutes(duration_minutes) AS end_date
FROM (
    SELECT *, timezone('UTC', timezone(zone_name, clock - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS early
    FROM series_occurrences
    WHERE clock::DATE >= '2020-01-15'
)
