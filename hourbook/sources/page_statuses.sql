-- Each distinct page with the status and the entries of its first response.
SELECT run_id, user_email, page_no, fetched_at,
       CASE WHEN json_type(document, '$.responses[0].status') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(document ->> '$.responses[0].status' AS INTEGER) END AS status,
       coalesce(status = 200, false) AS good,
       CASE WHEN good THEN json_extract(document, '$.responses[0].body.value[*]')
            ELSE [] END AS items
FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM event_pages
)
