-- uses: read_calendar_events, entry_times, drop_failed_mailboxes
WITH flat AS (
    SELECT run_id, user_email, page_no, position, fetched_at, event_id,
           coalesce(organizer_name, '') AS user_name, coalesce(subject, '') AS subject,
           coalesce(body_content, '') AS description, start_utc AS start_date, end_utc AS end_date,
           CASE WHEN modified_text IS NULL THEN fetched_at ELSE modified_utc END AS last_modified,
           coalesce(categories, []) AS categories
    FROM read_calendar_events
    JOIN entry_times USING (run_id, user_email, page_no, position)
    JOIN drop_failed_mailboxes USING (run_id, user_email, page_no)
)
SELECT *, CASE
    WHEN coalesce(event_id, '') = '' THEN 'missing_id'
    WHEN start_date IS NULL OR end_date IS NULL OR last_modified IS NULL THEN 'missing_time'
    WHEN list_count(categories) < len(categories) THEN 'null_category'
    WHEN list_max([length(text) FOR text IN
                   categories || [event_id, user_email, user_name, subject]]) > 255 THEN 'too_long'
    WHEN end_date < start_date THEN 'ends_before_start' END AS reject_reason
FROM flat
