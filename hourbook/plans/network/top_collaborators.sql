-- uses: colleague_pairs
SELECT user_email,
       (row_number() OVER (
           PARTITION BY user_email ORDER BY shared_minutes DESC, colleague_email
       ))::INTEGER AS place,
       colleague_email, meetings, shared_minutes
FROM colleague_pairs
QUALIFY place <= 5
