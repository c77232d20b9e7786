SELECT lexeme, feature,
    if(isfinite(pmi) AND pmi > 0, pmi, 0) AS ppmi,
    count_lf * pmi AS local_mi,
    2 * count_lf::DOUBLE / (count_l::DOUBLE + count_f) AS count_dice
FROM run_associations
