SELECT term, count(*) AS doc_freq,
       ln((1 + (SELECT count(*) FROM activities)) / (1 + count(*))) + 1 AS idf
FROM title_ngrams
GROUP BY term
