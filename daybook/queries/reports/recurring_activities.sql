WITH occurrences AS (
    SELECT DISTINCT schedule_id, title, begin_ts FROM activities WHERE title IS NOT NULL
), chained AS (
    SELECT *, begin_ts - INTERVAL 7 DAY * row_number() OVER slot AS series
    FROM occurrences
    WINDOW slot AS (
        PARTITION BY schedule_id, title, dayofweek(begin_ts), begin_ts::TIME ORDER BY begin_ts
    )
)
SELECT schedule_id, title, min(begin_ts) AS first_begin_ts, max(begin_ts) AS last_begin_ts,
       count(*) AS weeks
FROM chained
GROUP BY schedule_id, title, series
HAVING count(*) >= 3
