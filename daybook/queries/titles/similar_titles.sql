SELECT title,
       (row_number() OVER (PARTITION BY title ORDER BY cosine DESC, neighbour))::INTEGER
           AS neighbour_rank,
       neighbour, cosine
FROM _title_cosines
QUALIFY neighbour_rank <= 5
