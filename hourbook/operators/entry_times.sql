-- Each entry's three time texts, as written and as UTC instants.
-- uses: read_calendar_events, zone_names
WITH texts AS (
    SELECT run_id, user_email, page_no, position,
           unnest(['start', 'end', 'modified']) AS field,
           unnest([start_text, end_text, modified_text]) AS text,
           unnest([start_zone, end_zone, NULL]) AS windows_name
    FROM read_calendar_events
), clocks AS (
    SELECT texts.*,
           CASE WHEN windows_name <> '' THEN zone_name ELSE 'UTC' END AS zone,
           regexp_extract(text, '(Z|[+-]\d\d:\d\d)$', 1) AS stated,
           CASE WHEN regexp_full_match(
               text, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
           ) THEN TRY_CAST(left(left(text, length(text) - length(stated)), 26) AS TIMESTAMP)
           END AS written
    FROM texts LEFT JOIN zone_names USING (windows_name)
), instants AS (
    SELECT *, timezone('UTC', timezone(zone, written - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS early,
           CASE WHEN stated = 'Z' THEN written
                WHEN stated <> '' THEN written - to_minutes(
                    TRY_CAST(stated[1:3] AS INTEGER) * 60
                    + TRY_CAST(stated[1] || stated[5:6] AS INTEGER))
                WHEN timezone(zone, timezone('UTC', early)) = written THEN early
                ELSE timezone('UTC', timezone(zone, written)) END AS utc
    FROM clocks
)
SELECT run_id, user_email, page_no, position,
       max(written) FILTER (field = 'start') AS start_written,
       max(written) FILTER (field = 'end') AS end_written,
       max(utc) FILTER (field = 'start') AS start_utc,
       max(utc) FILTER (field = 'end') AS end_utc,
       max(utc) FILTER (field = 'modified') AS modified_utc
FROM instants
GROUP BY ALL
