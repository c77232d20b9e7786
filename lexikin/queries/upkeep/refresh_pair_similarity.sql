-- let corpus = corpus_before_and_after_feed
SELECT l1, l2,
    earlier.run IS NULL AS is_new,
    earlier.pmi_cosine AS old_pmi_cosine,
    later.* EXCLUDE (run, l1, l2)
FROM run_similarities AS later
LEFT JOIN (SELECT * FROM run_similarities WHERE run = 'before') AS earlier USING (l1, l2)
WHERE later.run = 'after'
