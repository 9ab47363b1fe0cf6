SELECT *, fetch_count - ok_count - not_found_count AS failed_count,
       (fetch_count - ok_count - not_found_count) / fetch_count AS failure_rate
FROM (
    SELECT coalesce(agency, '(unknown)') AS agency, date_trunc('hour', fetched_at) AS hour_start,
           count(DISTINCT fetch_id) AS fetch_count,
           count(DISTINCT fetch_id) FILTER (status = 200) AS ok_count,
           count(DISTINCT fetch_id) FILTER (status = 404) AS not_found_count
    FROM page_fetches
    LEFT JOIN schedules USING (schedule_id)
    GROUP BY 1, 2
)
