-- Each id's valid staged row with the highest arrival number.
-- uses: valid_staged
SELECT *, count(*) OVER of_id AS versions, min(staged_at) OVER of_id AS first_staged_at
FROM valid_staged
WINDOW of_id AS (PARTITION BY event_id)
QUALIFY arrival_no = max(arrival_no) OVER of_id
