-- uses: staged_winners
SELECT event_id, user_email, user_name, subject, description, start_date, end_date, last_modified,
       is_deleted, categories, arrival_no
FROM staged_winners
