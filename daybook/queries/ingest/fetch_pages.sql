WITH latest AS (
    SELECT DISTINCT ON (schedule_id, page_date) *
    FROM page_fetches
    ORDER BY fetched_at DESC, fetch_id DESC
), answers AS (
    SELECT schedule_id, page_date, r.url, if(fetch_id IS NULL, 404, status) AS status, html, error
    FROM page_requests r
    LEFT JOIN latest USING (schedule_id, page_date)
)
SELECT *,
       CASE WHEN status = 200 AND html IS NOT NULL THEN 'page'
            WHEN status IN (200, 404) THEN 'empty'
            ELSE 'failed' END AS outcome
FROM answers
