SELECT month_start, schedule_id, agency, hours,
       hours / nullif(8 * business_days, 0) AS utilization,
       rank() OVER (PARTITION BY month_start ORDER BY hours DESC) AS overall_rank,
       rank() OVER (PARTITION BY month_start, agency ORDER BY hours DESC) AS agency_rank
FROM hours_by_month
JOIN _month_capacity USING (month_start)
LEFT JOIN schedules USING (schedule_id)
