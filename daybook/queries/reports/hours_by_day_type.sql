SELECT schedule_id,
       CASE WHEN cal_date IS NULL THEN 'outside_calendar'
            WHEN is_business_day = 1 THEN 'business'
            WHEN is_holiday = 1 THEN 'holiday'
            ELSE 'day_off' END AS day_type,
       count(*) AS activity_count, count(DISTINCT day) AS active_days,
       sum(seconds) / 3600 AS hours
FROM _timed
LEFT JOIN work_calendar ON cal_date = day
GROUP BY ALL
