WITH means AS (
    SELECT schedule_id, floor(sum(seconds) / (60 * count(*)))::BIGINT AS overall,
           floor(sum(recent) / (60 * count(recent)))::BIGINT AS lately
    FROM (SELECT *, CASE WHEN day > DATE '2020-02-15' THEN seconds END AS recent FROM _daily)
    GROUP BY ALL
), against_calendar AS (
    SELECT schedule_id, count(*) FILTER (business = 1 AND seconds IS NULL) AS idle,
           100 * sum(coalesce(seconds, 0)) / nullif(8 * 3600 * sum(business), 0) AS share
    FROM _schedule_days
    WHERE elapsed
    GROUP BY ALL
)
SELECT schedule_id,
       floor(overall / 60)::BIGINT || 'h' || (overall % 60 + 60) % 60 AS mean_day,
       floor(lately / 60)::BIGINT || 'h' || (lately % 60 + 60) % 60 AS mean_day_30,
       coalesce(idle, 0) AS idle_days,
       round_even(share, 0)::BIGINT || '%' AS capacity_percent
FROM means
LEFT JOIN against_calendar USING (schedule_id)
