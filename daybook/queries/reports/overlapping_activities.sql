SELECT a.activity_id, a.schedule_id, count(*) AS overlap_count,
       sum(date_diff('second', greatest(a.begin_ts, b.begin_ts), least(a.end_ts, b.end_ts)))
           / 3600 AS shared_hours
FROM _timed a
JOIN _timed b USING (schedule_id, day)
WHERE a.seconds > 0 AND b.seconds > 0 AND a.activity_id <> b.activity_id
  AND a.begin_ts < b.end_ts AND b.begin_ts < a.end_ts
GROUP BY ALL
