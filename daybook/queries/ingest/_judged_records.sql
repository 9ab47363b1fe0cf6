WITH texts AS (
    SELECT DISTINCT record_id, schedule_id, page_date, pos,
           [f.field_text FOR f IN fields IF f.field_class = 'compromisso-inicio'][1] AS begin_text,
           [f.field_text FOR f IN fields IF f.field_class = 'compromisso-fim'][1] AS end_text,
           [f.field_text FOR f IN fields IF f.field_class = 'compromisso-titulo'][1] AS title,
           [f.field_text FOR f IN fields IF f.field_class = 'compromisso-local'][1] AS location,
           coalesce([f.field_class FOR f IN fields], []) AS classes
    FROM scraped_records
    WHERE record_class = 'item-compromisso'
), typed AS (
    SELECT *,
           [name FOR name IN
               ['compromisso-inicio', 'compromisso-fim', 'compromisso-titulo', 'compromisso-local']
            IF NOT list_contains(classes, name)] AS missing,
           [page_date + try_strptime(regexp_extract(clock, '^\d\d?h\d\d?$'), '%Hh%M')::TIME
            FOR clock IN [begin_text, end_text]] AS times
    FROM texts
)
SELECT *, times[1] AS begin_ts, times[2] AS end_ts,
       coalesce(array_to_string(missing, ','), '') AS missing_fields,
       CASE WHEN len(missing) > 0 THEN 'incomplete'
            WHEN times[1] IS NULL OR times[2] IS NULL THEN 'bad_clock'
            ELSE 'ok' END AS verdict
FROM typed
