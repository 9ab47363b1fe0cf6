-- Each schedule's calendar days through today or its last active day, whichever is later.
SELECT s.schedule_id, s.last_day, c.*, d.seconds, c.cal_date <= DATE '2020-03-16' AS elapsed
FROM (SELECT schedule_id, max(day) AS last_day FROM _daily GROUP BY ALL) s
JOIN _numbered_calendar c ON c.cal_date <= greatest(s.last_day, DATE '2020-03-16')
LEFT JOIN _daily d ON d.schedule_id = s.schedule_id AND d.day = c.cal_date
