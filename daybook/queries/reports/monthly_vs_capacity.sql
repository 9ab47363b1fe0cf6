SELECT schedule_id, month_start, coalesce(h.hours, 0) AS hours, business_days, capacity_hours,
       coalesce(h.hours, 0) / nullif(capacity_hours, 0) AS utilization
FROM capacity_by_month
LEFT JOIN hours_by_month h USING (schedule_id, month_start)
