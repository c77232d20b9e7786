-- The labelled, imputed rows.
SELECT vector_id, l1, l2, w1 AS word1, w2 AS word2, related AS label,
    COLUMNS('^(freq|prob|pmi|ttest)_')
FROM impute_nonfinite
JOIN judged_pairs USING (l1, l2)
