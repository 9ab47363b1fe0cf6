SELECT s.schedule_id, cal_date, count(d.day) AS active_days, avg(d.seconds) / 3600 AS mean_hours
FROM _schedule_days s
LEFT JOIN _daily d ON d.schedule_id = s.schedule_id AND d.day BETWEEN cal_date - 29 AND cal_date
WHERE elapsed
GROUP BY ALL
