WITH business_days AS (
    SELECT cal_date, row_number() OVER (ORDER BY cal_date DESC) AS days_back
    FROM work_calendar
    WHERE is_business_day = 1 AND cal_date <= DATE '2020-03-16'
), idle AS (
    SELECT schedule_id, cal_date, days_back,
           days_back + row_number() OVER (PARTITION BY schedule_id ORDER BY cal_date) AS streak
    FROM idle_business_days
    JOIN business_days USING (cal_date)
)
SELECT schedule_id, min(cal_date) AS first_day, max(cal_date) AS last_day,
       count(*) AS idle_days, min(days_back) = 1 AS ongoing
FROM idle
GROUP BY schedule_id, streak
