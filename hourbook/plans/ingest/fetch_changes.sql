-- uses: usable_fetches, read_calendar_events
WITH steps AS (
    SELECT user_email, run_id, lag(run_id) OVER (PARTITION BY user_email ORDER BY run_id) AS earlier
    FROM usable_fetches
    QUALIFY earlier IS NOT NULL
), listed AS (
    SELECT user_email, run_id AS listed_in, event_id, subject, categories,
           [start_text, start_zone, end_text, end_zone] AS times
    FROM read_calendar_events
    WHERE event_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY run_id, user_email, event_id ORDER BY page_no DESC, position DESC) = 1
)
SELECT user_email, run_id, event_id, earlier AS previous_run_id,
       CASE WHEN o.listed_in IS NULL THEN 'added' WHEN n.listed_in IS NULL THEN 'removed'
            WHEN o.times IS DISTINCT FROM n.times THEN 'moved'
            WHEN o.categories IS DISTINCT FROM n.categories THEN 'recategorised'
            WHEN o.subject IS DISTINCT FROM n.subject THEN 'retitled' END AS change
FROM (SELECT * FROM steps JOIN listed USING (user_email) WHERE listed_in = earlier) o
FULL JOIN (SELECT * FROM steps JOIN listed USING (user_email) WHERE listed_in = run_id) n
    USING (user_email, run_id, earlier, event_id)
WHERE change IS NOT NULL
