-- uses: timed_events, mailbox_zones
SELECT event_id, user_email, zone_name,
       timezone(zone_name, timezone('UTC', start_date)) AS local_start,
       timezone(zone_name, timezone('UTC', end_date)) AS local_end,
       date_diff('minute', start_date, local_start)::INTEGER AS offset_minutes,
       local_start::DATE <> event_date AS other_report_day
FROM timed_events JOIN mailbox_zones USING (user_email)
