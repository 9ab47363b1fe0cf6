-- The cosine of every two distinct titles that reaches one half, in both directions.
WITH firsts AS (
    SELECT title, min(activity_id) AS activity_id FROM activities GROUP BY ALL
), weights AS (
    SELECT activity_id, term, weight FROM title_tfidf SEMI JOIN firsts USING (activity_id)
), products AS (
    SELECT a.activity_id AS one, b.activity_id AS other,
           round(sum(a.weight * b.weight), 6) AS cosine
    FROM weights a
    JOIN weights b ON a.term = b.term AND a.activity_id <> b.activity_id
    GROUP BY ALL
)
SELECT a.title, b.title AS neighbour, cosine
FROM products
JOIN firsts a ON a.activity_id = one
JOIN firsts b ON b.activity_id = other
WHERE cosine >= 0.5
