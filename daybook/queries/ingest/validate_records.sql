SELECT record_id, schedule_id, verdict, missing_fields, begin_ts, end_ts
FROM _judged_records
