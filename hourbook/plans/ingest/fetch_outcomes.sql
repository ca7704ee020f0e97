-- uses: page_statuses
SELECT run_id, user_email, count(*) AS pages, count(*) FILTER (NOT good) AS failed_pages,
       min(page_no) FILTER (NOT good) AS first_failed_page,
       first(status ORDER BY page_no) FILTER (NOT good) AS first_failed_status,
       sum(len(items))::BIGINT AS entries, bool_and(good) AS usable
FROM page_statuses
GROUP BY ALL
