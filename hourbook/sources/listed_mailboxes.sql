-- Each address in the directory once.
SELECT DISTINCT account.mail AS user_email
FROM (SELECT unnest(users) AS account FROM user_pages)
WHERE account.mail <> ''
