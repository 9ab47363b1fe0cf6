WITH totals AS (
    SELECT schedule_id,
           sum(if(report = 'count_by_start_hour', amount, 0))::BIGINT AS count_by_hour,
           sum(if(report = 'count_by_location', amount, 0))::BIGINT AS count_by_place,
           sum(if(report = 'enriched_activities', 60 * amount, 0))::BIGINT AS minutes_total,
           sum(if(report = 'hours_by_month', 60 * amount, 0))::BIGINT AS minutes_by_month,
           sum(if(report = 'hours_by_weekday', 60 * amount, 0))::BIGINT AS minutes_by_weekday,
           sum(if(report = 'cumulative_hours', 60 * amount, 0))::BIGINT AS minutes_to_date,
           sum(if(report = 'capacity_by_month', amount / 8, 0))::BIGINT AS business_days_by_month,
           sum(if(report = 'capacity_by_weekday', amount / 8, 0))::BIGINT
               AS business_days_by_weekday
    FROM _report_rows
    GROUP BY ALL
)
SELECT *, count_by_hour = count_by_place AS counts_agree,
       minutes_total = minutes_by_month AND minutes_total = minutes_by_weekday
           AND minutes_total = minutes_to_date AS minutes_agree,
       business_days_by_month = business_days_by_weekday AS business_days_agree
FROM totals
