-- One row for every whole minute of every active event.
-- uses: timed_events
SELECT event_id, user_email, projects,
       date_trunc('minute', start_date) + to_minutes(unnest(range(minutes))) AS moment
FROM timed_events
