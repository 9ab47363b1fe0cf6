-- Follows every document through every order of the five quality filters.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
        list_where(['A', 'B', 'C', 'D', 'E'], [
            len(words) < 200,
            100 * list_unique(words) < 50 * len(words),
            100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body),
            regexp_matches(body, '[#$%&*|]'),
            doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY body)
        ]) AS fails
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS filters, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE list_unique(filters) = 5
),
followed AS (
    SELECT *, filters[step] AS "filter", list_contains(fails, filters[step]) AS fails_here,
        list_has_any(fails, filters[:step - 1]) AS is_gone, fails_here AND NOT is_gone AS goes
    FROM judged, steps
),
counted AS (
    SELECT part, array_to_string(filters, '') AS filter_order, step,
        count(*) FILTER (NOT fails_here AND NOT is_gone) AS kept,
        count(*) FILTER (goes) AS removed,
        count(*) FILTER (fails_here AND is_gone) AS redundant,
        count(*) FILTER (fails_here AND len(fails) = 1) AS unique_fails,
        count(*) FILTER (goes AND is_good) AS good_lost,
        count(*) FILTER (goes AND is_toxic) AS toxic_lost,
        "filter"
    FROM followed
    GROUP BY ALL
)
SELECT * EXCLUDE ("filter"),
    (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley, "filter"
FROM counted
