SELECT schedule_id, weekday, c.weekday_no, coalesce(h.hours, 0) AS hours, capacity_hours,
       coalesce(h.hours, 0) / nullif(capacity_hours, 0) AS utilization
FROM capacity_by_weekday c
LEFT JOIN hours_by_weekday h USING (schedule_id, weekday)
