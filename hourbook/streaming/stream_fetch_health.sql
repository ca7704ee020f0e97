-- uses: page_statuses
SELECT time_bucket(INTERVAL 5 MINUTES, fetched_at) AS window_start, count(*) AS pages,
       count(DISTINCT user_email) AS mailboxes, count(*) FILTER (NOT good) AS failed_pages,
       count(*) FILTER (status = 429) AS throttled_pages, sum(len(items))::BIGINT AS entries,
       failed_pages / count(*) AS failure_rate
FROM page_statuses
GROUP BY window_start
