WITH checked AS (
    SELECT DISTINCT arrival_no, event_id, user_email, CASE
        WHEN coalesce(event_id, '') = '' THEN 'missing_id'
        WHEN user_email IS NULL THEN 'missing_mailbox'
        WHEN start_date IS NULL OR end_date IS NULL OR last_modified IS NULL THEN 'missing_time'
        WHEN list_count(categories) < len(categories) THEN 'null_category'
        WHEN list_max([length(text) FOR text IN
                       list_concat(categories, [event_id, user_email, user_name, subject])]) > 255
            THEN 'too_long'
        WHEN end_date < start_date THEN 'ends_before_start' END AS reject_reason
    FROM staged_events
)
SELECT arrival_no, event_id, user_email, reject_reason IS NULL AS is_valid, reject_reason
FROM checked
