WITH merged AS (
    SELECT min(activity_id) AS activity_id, schedule_id, begin_ts, end_ts, title,
           coalesce(preferred_location, location) AS place, count(*) AS copies,
           (begin_ts::DATE + 1)::TIMESTAMP AS next_midnight
    FROM activities
    LEFT JOIN location_variants USING (location)
    GROUP BY schedule_id, begin_ts, end_ts, title, place
),
pieces AS (
    SELECT 0 AS piece, begin_ts AS since, if(end_ts < begin_ts, next_midnight, end_ts) AS till, *
    FROM merged
    UNION ALL
    SELECT 1, next_midnight, end_ts + INTERVAL 1 DAY, *
    FROM merged
    WHERE end_ts < begin_ts AND end_ts::TIME > '00:00'
)
SELECT activity_id, piece, schedule_id, since AS begin_ts, till AS end_ts, title,
       place AS location, date_diff('second', since, till) / 3600 AS hours, copies
FROM pieces
