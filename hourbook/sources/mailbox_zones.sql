-- The zone of every address that the directory, the pages or the stored events know.
-- uses: listed_mailboxes, zone_names
SELECT user_email, time_zone AS windows_name,
       coalesce(z.zone_name, 'UTC') AS zone_name, coalesce(z.resolved_by, 'default') AS resolved_by
FROM (
    SELECT user_email FROM listed_mailboxes
    UNION SELECT user_email FROM event_pages
    UNION SELECT user_email FROM calendar_event
)
LEFT JOIN (SELECT DISTINCT * FROM mailbox_settings) USING (user_email)
LEFT JOIN zone_names z ON z.windows_name = time_zone
