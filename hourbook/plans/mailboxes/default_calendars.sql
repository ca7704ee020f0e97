-- uses: listed_mailboxes
SELECT user_email, min(c.calendar_id) FILTER (is_default) AS calendar_id,
       first(name ORDER BY c.calendar_id) FILTER (is_default) AS calendar_name,
       count(c.calendar_id) AS calendars, count(*) FILTER (is_default) AS default_count
FROM listed_mailboxes LEFT JOIN mailbox_calendars c USING (user_email)
GROUP BY user_email
