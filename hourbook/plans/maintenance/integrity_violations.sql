WITH event_rows AS (
    SELECT 'events' AS scope, * FROM calendar_event
    UNION ALL BY NAME SELECT DISTINCT 'staged' AS scope, * FROM staged_events
), links AS (
    SELECT * FROM calendar_event_calendar_category
), breaches(scope, rule) AS (
    SELECT scope, 'repeated_id' FROM event_rows WHERE event_id IS NOT NULL
    GROUP BY scope, event_id HAVING count(*) > 1
    UNION ALL SELECT scope, 'missing_value' FROM event_rows
    WHERE event_id IS NULL OR user_email IS NULL
       OR start_date IS NULL OR end_date IS NULL OR last_modified IS NULL
    UNION ALL SELECT scope, 'too_long' FROM event_rows
    WHERE length(event_id) > 255 OR length(user_email) > 255
       OR length(user_name) > 255 OR length(subject) > 255
    UNION ALL SELECT scope, 'ends_before_start' FROM event_rows WHERE end_date < start_date
    UNION ALL SELECT 'categories', 'repeated_name' FROM calendar_category
    GROUP BY lower(rtrim(name, ' ')) HAVING count(*) > 1
    UNION ALL SELECT 'categories', 'too_long' FROM calendar_category WHERE length(name) > 255
    UNION ALL SELECT 'links', 'repeated_pair' FROM links
    GROUP BY event_id, category_id HAVING count(*) > 1
    UNION ALL SELECT 'links', 'unknown_event' FROM links ANTI JOIN calendar_event USING (event_id)
    UNION ALL SELECT 'links', 'unknown_category'
    FROM links ANTI JOIN calendar_category USING (category_id)
), rules(scope, rule, rows_checked) AS (
    SELECT scope, unnest(['repeated_id', 'missing_value', 'too_long', 'ends_before_start']),
           (SELECT count(*) FROM event_rows r WHERE r.scope = s.scope)
    FROM (VALUES ('events'), ('staged')) AS s(scope)
    UNION ALL SELECT 'categories', unnest(['repeated_name', 'too_long']), count(*)
    FROM calendar_category
    UNION ALL SELECT 'links', unnest(['repeated_pair', 'unknown_event', 'unknown_category']),
                     count(*)
    FROM links
)
SELECT r.scope, r.rule, count(b.rule) AS violations, rows_checked
FROM rules r LEFT JOIN breaches b ON b.scope = r.scope AND b.rule = r.rule
GROUP BY ALL
