-- uses: covered_minutes
WITH busy AS (
    SELECT user_email, timezone('Europe/Amsterdam', timezone('UTC', moment))::DATE AS event_date,
           count(*) AS events,
           moment - to_minutes(row_number() OVER (PARTITION BY user_email ORDER BY moment)) AS block
    FROM covered_minutes
    GROUP BY user_email, moment
)
SELECT user_email, event_date, sum(events)::BIGINT AS booked_minutes, count(*) AS busy_minutes,
       max(events) AS peak_events, max(block_minutes) AS longest_block_minutes
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_email, event_date, block) AS block_minutes FROM busy
)
GROUP BY ALL
