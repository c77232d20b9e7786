SELECT lexeme, feature, count_lf, count_l, count_f, p_l, p_f, prob AS p_f_given_l, p_lf
FROM run_associations
