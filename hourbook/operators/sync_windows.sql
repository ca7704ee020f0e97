-- Each mailbox's 181 days around every centre date in use. A repeated midnight is its first one.
-- uses: mailbox_zones
WITH centres AS (
    SELECT unnest(['2024-11-01', '2024-12-07', '2025-01-15', '2025-02-01'])::DATE AS centre_date
    UNION SELECT fetched_at::DATE FROM event_pages
), midnights AS (
    SELECT zone_name, centre_date, (centre_date + shift)::TIMESTAMP AS clock,
           timezone('UTC', timezone(zone_name, clock - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS early,
           CASE WHEN timezone(zone_name, timezone('UTC', early)) = clock THEN early
                ELSE timezone('UTC', timezone(zone_name, clock)) END AS utc
    FROM (SELECT DISTINCT zone_name FROM mailbox_zones), centres, (VALUES (-90), (91)) AS s(shift)
)
SELECT user_email, centre_date, zone_name, min(utc) AS window_start, max(utc) AS window_end
FROM mailbox_zones JOIN midnights USING (zone_name)
GROUP BY ALL
