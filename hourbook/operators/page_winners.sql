-- Each id's last valid arrival, for the fixed sync, the backfill and the moving window.
-- uses: normalize_events, listed_mailboxes, sync_windows
SELECT mode, e.*, min(fetched_at) OVER (PARTITION BY mode, event_id) AS first_fetched_at,
       nullif(array_to_string(
           list_sort(list_distinct([lower(rtrim(name, ' ')) FOR name IN categories])), ', '
       ), CASE WHEN len(categories) = 0 THEN '' END) AS category_keys
FROM normalize_events e
JOIN listed_mailboxes USING (user_email)
JOIN sync_windows w USING (user_email)
JOIN (VALUES ('sync', DATE '2025-01-15'), ('backfill', DATE '2024-11-01'), ('continuous', NULL))
    AS modes(mode, centre) ON w.centre_date = coalesce(centre, fetched_at::DATE)
WHERE reject_reason IS NULL AND start_date < window_end AND end_date > window_start
QUALIFY row_number() OVER (
    PARTITION BY mode, event_id ORDER BY run_id DESC, user_email DESC, page_no DESC, position DESC
) = 1
