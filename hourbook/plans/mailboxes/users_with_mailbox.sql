-- uses: read_users
SELECT mail AS user_email, count(DISTINCT user_id) AS accounts
FROM read_users
WHERE mail <> ''
GROUP BY mail
