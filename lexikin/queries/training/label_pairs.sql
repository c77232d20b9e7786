SELECT vector_id, w1 AS word1, w2 AS word2, related AS label, COLUMNS('^(freq|prob|pmi|ttest)_')
FROM pair_vectors
JOIN judged_pairs USING (l1, l2)
