SELECT schedule_id, cal_date, month_start, weekday
FROM calendar_days
WHERE is_business_day = 1 AND hours IS NULL
