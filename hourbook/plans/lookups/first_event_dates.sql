SELECT start_date::DATE AS event_date, count(*) AS events,
       (sum(count(*)) OVER ())::BIGINT AS events_in_range
FROM calendar_event
WHERE start_date >= '2024-01-01' AND end_date <= '2026-12-31'
GROUP BY event_date
ORDER BY event_date
LIMIT 5
