-- uses: read_users
SELECT *, coalesce(display_name, 'No Name') || ' (' || mail || ')' AS label
FROM read_users
WHERE mail <> ''
