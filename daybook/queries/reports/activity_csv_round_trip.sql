SELECT * REPLACE (nullif(title, '') AS title, nullif(location, '') AS location)
FROM enriched_activities
