-- uses: stream_apply_changes, linked_names, staged_winners, winner_mentions
SELECT user_email, timezone('Europe/Amsterdam', timezone('UTC', start_date))::DATE AS event_date,
       category_key AS project_key,
       sum(date_diff('minute', start_date, end_date))::BIGINT AS total_minutes,
       round(total_minutes / 15)::BIGINT / 4 AS total_hours
FROM stream_apply_changes
JOIN (
    SELECT event_id, category_key FROM linked_names ANTI JOIN staged_winners USING (event_id)
    UNION SELECT event_id, category_key FROM winner_mentions
) USING (event_id)
WHERE NOT is_deleted AND contains(category_key, '[project]')
GROUP BY 1, 2, 3
