-- uses: colleague_pairs
WITH RECURSIVE reach(user_email, member) AS (
    SELECT DISTINCT user_email, user_email FROM calendar_event
    UNION
    SELECT r.user_email, colleague_email
    FROM reach r JOIN colleague_pairs p ON p.user_email = member
)
SELECT user_email, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY user_email
