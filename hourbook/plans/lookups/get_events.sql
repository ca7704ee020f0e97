-- uses: linked_names
SELECT request, e.* EXCLUDE (created_at, updated_at)
FROM calendar_event e, (
    VALUES ('category', '[project] internal', NULL),
           ('category_mailbox', '[activity] review', 'bookings@corp.example'),
           ('range', NULL, NULL),
           ('range_mailbox', NULL, 'bookings@corp.example'),
           ('unknown', 'no such label', NULL)
) AS requests(request, category, mailbox)
WHERE (mailbox IS NULL OR user_email = mailbox)
  AND CASE WHEN category IS NULL THEN start_date >= '2024-12-01' AND end_date <= '2025-01-16'
           ELSE event_id IN (SELECT event_id FROM linked_names WHERE category_key = category) END
