WITH spellings AS (
    SELECT location, count(*) AS activity_count,
           trim(regexp_replace(lower(strip_accents(location)), '[^\p{L}\p{N}]+', ' ', 'g'))
               AS place_key
    FROM activities
    GROUP BY location
)
SELECT location, place_key,
       first_value(location) OVER (place ORDER BY activity_count DESC, location)
           AS preferred_location,
       activity_count, (sum(activity_count) OVER place)::BIGINT AS place_count
FROM spellings
WHERE place_key <> ''
WINDOW place AS (PARTITION BY place_key)
QUALIFY count(*) OVER place > 1
