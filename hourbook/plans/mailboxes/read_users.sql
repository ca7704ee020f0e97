SELECT page_no, position, account.id AS user_id, account.display_name, account.mail,
       account.user_principal_name
FROM (
    SELECT page_no, unnest(users) AS account,
           (generate_subscripts(users, 1) - 1)::INTEGER AS position
    FROM (SELECT DISTINCT * FROM user_pages)
)
WHERE account IS NOT NULL
