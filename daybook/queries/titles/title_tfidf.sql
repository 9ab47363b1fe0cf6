SELECT activity_id, term,
       term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY activity_id))
           AS weight
FROM title_ngrams
JOIN title_vocabulary USING (term)
