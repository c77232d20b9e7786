-- The counts, probabilities and associations of each run.
SELECT *,
    count_l::DOUBLE / count_all_l AS p_l,
    count_f::DOUBLE / count_all_f AS p_f,
    count_lf::DOUBLE / count_all_l AS p_lf,
    count_lf::DOUBLE AS freq,
    count_lf::DOUBLE / count_l AS prob,
    log2(p_lf / (p_l * p_f)) AS pmi,
    (p_lf - p_l * p_f) / sqrt(p_l * p_f) AS ttest
FROM run_counts
