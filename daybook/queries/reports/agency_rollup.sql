SELECT ['agency_month', 'agency', 'month', 'all'][grouping(body, period) + 1] AS grain,
       coalesce(body, '(all)') AS agency, coalesce(period, '(all)') AS year_month,
       count(DISTINCT schedule_id) AS schedule_count,
       count(DISTINCT (schedule_id, day)) AS active_days,
       count(*) AS activity_count, sum(seconds) / 3600 AS hours,
       sum(seconds) / 3600 / count(DISTINCT (schedule_id, day)) AS mean_day_hours
FROM (
    SELECT *, coalesce(agency, '(unknown)') AS body, strftime(day, '%Y-%m') AS period
    FROM _timed
    LEFT JOIN schedules USING (schedule_id)
)
GROUP BY CUBE (body, period)
HAVING count(*) > 0
