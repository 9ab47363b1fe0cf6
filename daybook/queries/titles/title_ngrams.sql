WITH words AS (
    SELECT activity_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT activity_id, regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}') AS tokens
        FROM activities
    )
), kept AS (
    SELECT activity_id, word AS w1, lead(word, 1) OVER title AS w2,
           lead(word, 2) OVER title AS w3, lead(word, 3) OVER title AS w4
    FROM words
    ANTI JOIN stop_words USING (word)
    WINDOW title AS (PARTITION BY activity_id ORDER BY place)
), occurrences AS (
    SELECT activity_id, unnest([1, 2, 3, 4]) AS n,
           unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3,
                   w1 || ' ' || w2 || ' ' || w3 || ' ' || w4]) AS term
    FROM kept
)
SELECT activity_id, term, n, count(*) AS term_count
FROM occurrences
WHERE term IS NOT NULL
GROUP BY ALL
