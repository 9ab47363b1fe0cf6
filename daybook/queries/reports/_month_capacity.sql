SELECT month_start, sum(business)::BIGINT AS business_days
FROM _numbered_calendar
GROUP BY ALL
