-- Each active event once for each of its projects.
-- uses: timed_events
SELECT *, unnest(projects) AS project_name FROM timed_events
