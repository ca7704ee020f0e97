-- uses: timed_events
WITH booked AS (
    SELECT unnest(activities) AS activity_name, event_date, minutes
    FROM timed_events WHERE minutes BETWEEN 1 AND 1439
), days AS (
    SELECT activity_name, event_date, coalesce(sum(minutes), 0) / 60 AS hours
    FROM (
        SELECT activity_name, DATE '2024-12-16' + unnest(range(-84, 28))::INTEGER AS event_date
        FROM (SELECT DISTINCT activity_name FROM booked WHERE event_date < '2024-12-16')
    )
    LEFT JOIN booked USING (activity_name, event_date)
    GROUP BY ALL
)
SELECT activity_name, coming.event_date, coming.hours AS actual_hours,
       median(past.hours) AS forecast_hours
FROM days coming JOIN days past USING (activity_name)
WHERE coming.event_date >= '2024-12-16' AND past.event_date < '2024-12-16'
  AND isodow(past.event_date) = isodow(coming.event_date)
GROUP BY ALL
