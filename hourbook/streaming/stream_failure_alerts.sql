-- uses: fetch_outcomes
SELECT user_email, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS failures,
       recovered_run_id
FROM (
    SELECT *, (SELECT min(later.run_id) FROM fetch_outcomes later
               WHERE later.user_email = f.user_email AND later.run_id > f.run_id AND later.usable
              ) AS recovered_run_id
    FROM fetch_outcomes f
    WHERE NOT usable
)
GROUP BY user_email, recovered_run_id
HAVING count(*) >= 2
