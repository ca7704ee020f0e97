SELECT * FROM calendar_event WHERE start_date >= '2025-01-15'
