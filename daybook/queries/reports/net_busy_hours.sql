SELECT schedule_id, day AS activity_date, any_value(seconds) / 3600 AS hours,
       count(running) / 60 AS net_hours,
       coalesce(sum(running - 1), 0) / 60 AS double_counted_hours,
       coalesce(max(running), 0) AS peak_parallel
FROM _daily
LEFT JOIN (
    SELECT schedule_id, day, moment, count(*) AS running FROM _busy_minutes GROUP BY ALL
) USING (schedule_id, day)
GROUP BY ALL
