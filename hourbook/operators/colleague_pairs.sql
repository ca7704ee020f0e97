-- What each ordered pair of mailboxes shares.
-- uses: meeting_copies
WITH attendance AS (SELECT DISTINCT meeting_id, user_email, minutes FROM meeting_copies)
SELECT a.user_email, b.user_email AS colleague_email,
       count(*) AS meetings, sum(a.minutes)::BIGINT AS shared_minutes
FROM attendance a JOIN attendance b USING (meeting_id)
WHERE a.user_email <> b.user_email
GROUP BY ALL
