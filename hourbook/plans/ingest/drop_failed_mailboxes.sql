-- uses: page_statuses, usable_fetches
SELECT run_id, user_email, page_no, fetched_at
FROM page_statuses JOIN usable_fetches USING (run_id, user_email)
