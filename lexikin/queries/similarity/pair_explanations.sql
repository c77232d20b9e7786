SELECT l1, l2,
    (row_number() OVER (
        PARTITION BY l1, l2 ORDER BY round(pmi1 * pmi2, 9) DESC, feature
    ))::INTEGER AS rank_no,
    feature,
    pmi1 * pmi2 AS contribution,
    pmi1 * pmi2 / sum(pmi1 * pmi2) OVER (PARTITION BY l1, l2) AS share
FROM pair_feature_matrix
WHERE isfinite(pmi1) AND pmi1 > 0 AND isfinite(pmi2) AND pmi2 > 0
QUALIFY rank_no <= 5
