SELECT schedule_id, day, sum(seconds)::BIGINT AS seconds, count(*) AS activity_count
FROM _timed
GROUP BY ALL
