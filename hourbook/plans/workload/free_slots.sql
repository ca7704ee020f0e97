-- A free stretch begins at opening time or at the end of an event, if no event covers that moment.
-- uses: resolve_user_timezones
WITH hours AS (
    SELECT user_email, day::DATE AS local_date,
           timezone('UTC', timezone(zone_name, day + INTERVAL 9 HOURS)) AS opens,
           timezone('UTC', timezone(zone_name, day + INTERVAL 17 HOURS)) AS closes
    FROM resolve_user_timezones,
         generate_series(DATE '2025-01-15', DATE '2025-02-11', INTERVAL 1 DAY) AS days(day)
    WHERE isodow(day) <= 5
), busy AS (
    SELECT * FROM hours JOIN calendar_event USING (user_email)
    WHERE NOT is_deleted AND end_date > start_date AND start_date < closes AND end_date > opens
), beginnings AS (
    SELECT user_email, local_date, closes, opens AS slot_start FROM hours
    UNION SELECT user_email, local_date, closes, end_date FROM busy
)
SELECT f.user_email, slot_start, least(f.closes, min(b.start_date)) AS slot_end, f.local_date,
       date_diff('microsecond', slot_start, slot_end) // 60000000 AS minutes
FROM beginnings f
LEFT JOIN busy b
    ON b.user_email = f.user_email AND b.local_date = f.local_date AND b.end_date > slot_start
GROUP BY f.user_email, f.local_date, f.closes, slot_start
HAVING minutes >= 30
