SELECT schedule_id, (dayofweek(moment) + 1)::INTEGER AS weekday_no,
       hour(moment)::INTEGER AS clock_hour, count(*) / 60 AS hours,
       count(DISTINCT activity_id) AS piece_count
FROM _busy_minutes
GROUP BY ALL
