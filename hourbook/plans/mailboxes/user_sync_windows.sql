-- uses: sync_windows, listed_mailboxes
SELECT *, strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z') AS start_text,
       strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z') AS end_text
FROM sync_windows JOIN listed_mailboxes USING (user_email)
WHERE centre_date IN ('2024-12-07', '2025-01-15', '2025-02-01')
