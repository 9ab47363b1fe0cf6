WITH marked AS (
    SELECT *, coalesce(begin_ts > max(end_ts) OVER earlier + INTERVAL 15 MINUTE, true) AS opens
    FROM _timed
    WHERE seconds > 0
    WINDOW earlier AS (
        PARTITION BY schedule_id ORDER BY begin_ts, activity_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY schedule_id ORDER BY begin_ts) AS block
    FROM marked
)
SELECT schedule_id, min(begin_ts) AS block_begin, max(end_ts) AS block_end,
       count(*) AS activity_count, sum(seconds) / 3600 AS hours
FROM numbered
GROUP BY schedule_id, block
