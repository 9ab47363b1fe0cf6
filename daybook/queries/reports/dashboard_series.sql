WITH points AS (
    SELECT schedule_id, report AS series, label, amount
    FROM _report_rows
    UNION ALL
    SELECT schedule_id, unnest(['first_days', 'last_days']), day_hour::VARCHAR,
           unnest([first_days, last_days])
    FROM day_boundary_histogram
    UNION ALL
    SELECT schedule_id, unnest(['cum_hours', 'cum_capacity_hours', 'utilization']),
           cal_date::VARCHAR, unnest([cum_hours, cum_capacity_hours, utilization])
    FROM cumulative_hours
)
SELECT * FROM points WHERE label <> '' AND amount IS NOT NULL
