SELECT activity_id, schedule_id, day AS activity_date, seconds / 3600 AS hours,
       c.* EXCLUDE (cal_date)
FROM _timed
LEFT JOIN work_calendar c ON cal_date = day
