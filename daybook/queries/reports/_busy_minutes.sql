-- A row for every minute of every activity.
SELECT activity_id, schedule_id, day, unnest(range(begin_ts, end_ts, INTERVAL 1 MINUTE)) AS moment
FROM _timed
