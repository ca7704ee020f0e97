-- The distinct staged rows that are fit to merge.
-- uses: validate_events
SELECT DISTINCT * FROM staged_events
WHERE arrival_no IN (SELECT arrival_no FROM validate_events WHERE is_valid)
