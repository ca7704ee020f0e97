WITH booked AS (SELECT * FROM calendar_event WHERE NOT is_deleted AND end_date > start_date)
SELECT a.event_id, a.user_email, a.start_date, a.end_date, count(*) AS clashes,
       count(*) FILTER (a.start_date = b.start_date AND a.end_date = b.end_date) AS same_time
FROM booked a
JOIN booked b ON a.user_email = b.user_email AND a.event_id <> b.event_id
             AND a.start_date < b.end_date AND b.start_date < a.end_date
GROUP BY ALL
