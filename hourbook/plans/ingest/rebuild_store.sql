-- uses: page_winners
SELECT lower(rtrim(spelling, ' ')) AS category_key,
       first(spelling ORDER BY run_id, user_email, page_no, position, place) AS name,
       row_number() OVER (ORDER BY category_key) AS category_id,
       contains(category_key, '[project]')::INTEGER AS is_project,
       contains(category_key, '[activity]')::INTEGER AS is_activity,
       count(DISTINCT event_id) AS events, count(DISTINCT user_email) AS mailboxes
FROM (
    SELECT *, unnest(categories) AS spelling, generate_subscripts(categories, 1) AS place
    FROM page_winners WHERE mode = 'sync'
)
GROUP BY category_key
