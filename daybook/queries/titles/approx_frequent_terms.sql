SELECT term, doc_freq AS approx_doc_freq
FROM title_vocabulary
WHERE 200 * doc_freq >= (SELECT count(*) FROM activities)
