SELECT schedule_id, max(begin_ts)::DATE AS last_date, max(begin_ts)::DATE + 1 AS resume_date,
       max(activity_id) AS max_activity_id, max(max(activity_id)) OVER () AS table_max_id
FROM activities
GROUP BY schedule_id
