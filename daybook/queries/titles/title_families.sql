WITH RECURSIVE links AS MATERIALIZED (
    SELECT title, neighbour FROM _title_cosines WHERE cosine >= 0.7
), reached(title, origin) AS (
    SELECT DISTINCT title, title FROM activities WHERE title IS NOT NULL
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (title) WHERE origin < neighbour
), members AS (
    SELECT title, min(origin) AS family_title FROM reached GROUP BY ALL
)
SELECT *
FROM members
JOIN (
    SELECT family_title, count(DISTINCT title) AS family_size, count(*) AS family_activities,
           sum(seconds) / 3600 AS family_hours
    FROM members
    JOIN _timed USING (title)
    GROUP BY ALL
) USING (family_title)
