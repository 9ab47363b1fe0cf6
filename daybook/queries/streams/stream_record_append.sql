SELECT record_id, schedule_id, begin_ts, end_ts, title, location
FROM _judged_records
WHERE verdict = 'ok'
