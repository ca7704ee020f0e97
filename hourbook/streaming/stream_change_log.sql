-- uses: valid_staged
WITH marked AS (
    SELECT *, lag({'start': start_date, 'end': end_date, 'deleted': is_deleted})
                  OVER (PARTITION BY event_id ORDER BY arrival_no)
              IS DISTINCT FROM {'start': start_date, 'end': end_date, 'deleted': is_deleted}
              AS opens
    FROM valid_staged
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY event_id ORDER BY arrival_no))::INTEGER AS n
    FROM marked
)
SELECT event_id, n AS version_no, min(v.arrival_no) AS arrival_no,
       arg_min(staged_at, v.arrival_no) AS staged_at, start_date, end_date, is_deleted,
       count(*) AS arrivals,
       lead(min(v.arrival_no)) OVER (PARTITION BY event_id ORDER BY n) AS replaced_by
FROM numbered v
GROUP BY event_id, n, start_date, end_date, is_deleted
