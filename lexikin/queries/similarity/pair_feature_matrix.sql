SELECT l1, l2, feature, has1, has2,
    values1[1] AS freq1, values1[2] AS prob1, values1[3] AS pmi1, values1[4] AS ttest1,
    values2[1] AS freq2, values2[2] AS prob2, values2[3] AS pmi2, values2[4] AS ttest2
FROM aligned_features
