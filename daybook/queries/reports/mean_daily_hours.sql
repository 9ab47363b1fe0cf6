SELECT schedule_id, count(*) AS active_days, avg(seconds) / 3600 AS mean_hours,
       count(*) FILTER (day > DATE '2020-02-15') AS active_days_30,
       avg(seconds) FILTER (day > DATE '2020-02-15') / 3600 AS mean_hours_30
FROM _daily
GROUP BY ALL
