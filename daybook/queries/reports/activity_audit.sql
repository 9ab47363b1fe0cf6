SELECT schedule_id, count(*) AS activity_count,
       count(*) FILTER (seconds < 0) AS negative_length,
       count(*) FILTER (seconds = 0) AS zero_length,
       count(*) FILTER (begin_ts::TIME >= TIME '23:30') AS wrapped_start,
       count(*) FILTER (title IS NULL OR title = '') AS no_title,
       count(*) FILTER (location IS NULL OR location = '') AS no_location,
       count(*) FILTER (cal_date IS NULL) AS outside_calendar,
       count(*) - count(DISTINCT (begin_ts, end_ts, title, location)) AS repeats,
       count(*) FILTER (loaded_at::DATE - day > 30) AS loaded_late
FROM _timed
LEFT JOIN work_calendar ON cal_date = day
GROUP BY ALL
