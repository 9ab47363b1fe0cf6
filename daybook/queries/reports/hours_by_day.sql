SELECT schedule_id, activity_date, count(*) AS activity_count,
       sum(date_diff('second', begin_ts, end_ts)) / 3600 AS hours,
       min(begin_hour) AS first_hour, max(end_hour) AS last_hour
FROM enriched_activities
GROUP BY ALL
