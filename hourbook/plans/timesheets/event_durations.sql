SELECT event_id, start_date, end_date, date_diff('minute', start_date, end_date) AS minutes
FROM calendar_event
