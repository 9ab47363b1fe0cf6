WITH typed AS (
    SELECT schedule_id, meeting_id, times[1] AS begin_ts, times[2] AS end_ts,
           meeting_title AS title, meeting_location AS location
    FROM (
        SELECT DISTINCT *,
               [try_cast(
                    regexp_extract(t, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
                    AS TIMESTAMP
                ) FOR t IN [begin_hour, end_hour]] AS times
        FROM legacy_meetings
    )
), judged AS (
    SELECT m.*, known_id,
           CASE WHEN m.begin_ts IS NULL OR m.end_ts IS NULL THEN 'rejected'
                WHEN known_id IS NOT NULL THEN 'known'
                ELSE 'inserted' END AS outcome
    FROM typed m
    LEFT JOIN (
        SELECT schedule_id, begin_ts, end_ts, title, location, min(activity_id) AS known_id
        FROM activities
        GROUP BY ALL
    ) a ON a.schedule_id = m.schedule_id AND a.begin_ts = m.begin_ts AND a.end_ts = m.end_ts
       AND a.title IS NOT DISTINCT FROM m.title AND a.location IS NOT DISTINCT FROM m.location
)
SELECT * EXCLUDE (known_id),
       if(
           outcome = 'inserted',
           (SELECT coalesce(max(activity_id), 0) FROM activities) + row_number() OVER in_order,
           known_id
       ) AS activity_id
FROM judged
WINDOW in_order AS (
    PARTITION BY outcome
    ORDER BY schedule_id, meeting_id, begin_ts, end_ts, title NULLS FIRST, location NULLS FIRST
)
