WITH means AS (
    SELECT schedule_id, last_date, avg(seconds) / 3600 AS mean_hours,
           avg(seconds) FILTER (day > last_date - 30) / 3600 AS mean_hours_30
    FROM _daily
    JOIN high_water_mark USING (schedule_id)
    GROUP BY ALL
), against_calendar AS (
    SELECT schedule_id, count(*) FILTER (business = 1 AND seconds IS NULL) AS idle,
           sum(coalesce(seconds, 0)) / nullif(8 * 3600 * sum(business), 0) AS utilization
    FROM _schedule_days
    WHERE cal_date <= last_day
    GROUP BY ALL
)
SELECT means.*, coalesce(idle, 0) AS idle_days, utilization
FROM means
LEFT JOIN against_calendar USING (schedule_id)
