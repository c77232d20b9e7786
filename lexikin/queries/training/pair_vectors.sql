-- The well-formed vector lines, with a column for each value.
SELECT vector_id, l1, l2,
    v[1] AS freq_manhattan, v[2] AS freq_euclidean, v[3] AS freq_cosine,
    v[4] AS freq_jaccard, v[5] AS freq_dice, v[6] AS freq_js,
    v[7] AS prob_manhattan, v[8] AS prob_euclidean, v[9] AS prob_cosine,
    v[10] AS prob_jaccard, v[11] AS prob_dice, v[12] AS prob_js,
    v[13] AS pmi_manhattan, v[14] AS pmi_euclidean, v[15] AS pmi_cosine,
    v[16] AS pmi_jaccard, v[17] AS pmi_dice, v[18] AS pmi_js,
    v[19] AS ttest_manhattan, v[20] AS ttest_euclidean, v[21] AS ttest_cosine,
    v[22] AS ttest_jaccard, v[23] AS ttest_dice, v[24] AS ttest_js
FROM (SELECT *, texts::DOUBLE[] AS v FROM checked_vectors WHERE well_formed)
