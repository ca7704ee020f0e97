-- uses: fetch_outcomes, normalize_events
WITH valid AS (SELECT * FROM normalize_events WHERE reject_reason IS NULL),
judged AS (
    SELECT run_id, user_email,
           (SELECT count(DISTINCT event_id) FROM valid v
            WHERE v.run_id = f.run_id AND v.user_email = f.user_email AND NOT EXISTS (
                FROM valid l
                WHERE l.user_email = v.user_email AND l.event_id = v.event_id AND l.run_id > v.run_id
           )) AS last_versions,
           CASE WHEN run_id = max(run_id) OVER mailbox THEN 'latest'
                WHEN run_id = max(run_id) FILTER (usable) OVER mailbox THEN 'latest_usable'
           END AS newest, usable
    FROM fetch_outcomes f
    WINDOW mailbox AS (PARTITION BY user_email)
), sizes AS (
    SELECT run_id, user_email, count(*) AS pages,
           sum(coalesce(length(payload), 0))::BIGINT AS payload_chars
    FROM (SELECT DISTINCT * FROM event_pages)
    GROUP BY ALL
)
SELECT run_id, user_email,
       coalesce(newest, CASE WHEN last_versions > 0 THEN 'last_version'
                             WHEN usable THEN 'superseded' ELSE 'failed' END) AS reason,
       CASE WHEN reason IN ('failed', 'superseded') THEN 'archive' ELSE 'landing' END AS location,
       last_versions, pages, payload_chars
FROM judged JOIN sizes USING (run_id, user_email)
