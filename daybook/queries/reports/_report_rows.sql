-- The schedule, the label and the main amount of every row of every report.
SELECT 'hours_by_month' AS report, schedule_id, month_start::VARCHAR AS label, hours AS amount
FROM hours_by_month
UNION ALL SELECT 'hours_by_weekday', schedule_id, weekday, hours FROM hours_by_weekday
UNION ALL SELECT 'enriched_activities', schedule_id, NULL, hours FROM enriched_activities
UNION ALL SELECT 'similarity_map', schedule_id, NULL, hours FROM enriched_activities
UNION ALL SELECT 'calendar_days', schedule_id, NULL, hours FROM calendar_days
UNION ALL SELECT 'cumulative_hours', schedule_id, NULL, hours FROM cumulative_hours
UNION ALL SELECT 'capacity_by_month', schedule_id, month_start::VARCHAR, capacity_hours
FROM capacity_by_month
UNION ALL SELECT 'capacity_by_weekday', schedule_id, weekday, capacity_hours
FROM capacity_by_weekday
UNION ALL SELECT 'count_by_start_hour', schedule_id, begin_hour::VARCHAR, activity_count
FROM count_by_start_hour
UNION ALL SELECT 'count_by_location', schedule_id, location, activity_count
FROM count_by_location
UNION ALL SELECT 'day_boundary_histogram', schedule_id, NULL, first_days
FROM day_boundary_histogram
