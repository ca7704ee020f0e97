-- uses: covered_minutes, mailbox_zones
SELECT user_email, date_trunc('week', clock)::DATE AS week_start,
       count(*) FILTER (isodow(clock) <= 5 AND hour(clock) BETWEEN 9 AND 16) AS office_minutes,
       count(*) FILTER (isodow(clock) <= 5 AND hour(clock) NOT BETWEEN 9 AND 16)
           AS off_hours_minutes,
       count(*) FILTER (isodow(clock) > 5) AS weekend_minutes,
       (off_hours_minutes + weekend_minutes) / count(*) AS outside_share
FROM (
    SELECT user_email, timezone(zone_name, timezone('UTC', moment)) AS clock
    FROM covered_minutes JOIN mailbox_zones USING (user_email)
)
GROUP BY 1, 2
