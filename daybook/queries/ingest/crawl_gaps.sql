WITH periods AS (
    SELECT schedule_id,
           unnest(generate_series(min(page_date), max(page_date), INTERVAL 1 DAY))::DATE
               AS page_date
    FROM page_fetches
    GROUP BY schedule_id
), uncovered AS (
    SELECT schedule_id, page_date, count(DISTINCT fetch_id) AS fetches,
           page_date - (row_number() OVER (PARTITION BY schedule_id ORDER BY page_date))::INTEGER
               AS run
    FROM periods
    LEFT JOIN page_fetches USING (schedule_id, page_date)
    GROUP BY schedule_id, page_date
    HAVING count(*) FILTER (status IN (200, 404)) = 0
)
SELECT schedule_id, min(page_date) AS first_day, max(page_date) AS last_day, count(*) AS gap_days,
       count(*) FILTER (fetches = 0) AS never_fetched_days, sum(fetches)::BIGINT AS failed_fetches
FROM uncovered
GROUP BY schedule_id, run
