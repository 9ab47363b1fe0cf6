SELECT schedule_id,
       (row_number() OVER (PARTITION BY schedule_id ORDER BY score DESC, term))::INTEGER
           AS term_rank,
       term, score, activity_count
FROM (
    SELECT schedule_id, term, round(sum(weight), 6) AS score, count(*) AS activity_count
    FROM title_tfidf
    JOIN activities USING (activity_id)
    GROUP BY ALL
)
QUALIFY term_rank <= 10
