SELECT title AS title_a, neighbour AS title_b, cosine
FROM _title_cosines
WHERE cosine >= 0.7 AND title < neighbour
