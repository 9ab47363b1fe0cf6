SELECT schedule_id, day::DATE AS page_date, base_url || strftime(day, '%Y-%m-%d') AS url,
       if(resume_date IS NULL, 'backfill', 'increment') AS load_kind
FROM (
    SELECT *,
           unnest(generate_series(
               coalesce(resume_date, first_date, DATE '2019-01-01'), DATE '2020-03-16',
               INTERVAL 1 DAY
           )) AS day
    FROM schedules
    LEFT JOIN high_water_mark USING (schedule_id)
)
