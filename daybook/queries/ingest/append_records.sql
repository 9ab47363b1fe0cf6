SELECT (SELECT coalesce(max(activity_id), 0) FROM activities)
           + row_number() OVER (ORDER BY page_date, schedule_id, pos, record_id) AS activity_id,
       schedule_id, begin_ts, end_ts, title, location, record_id
FROM _judged_records
WHERE verdict = 'ok'
